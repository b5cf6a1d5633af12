-- uses: checked_rows
SELECT *, count(*) AS violations
FROM (SELECT table_name, unnest(column_names) AS column_name, unnest(findings) AS rule FROM checked_rows)
WHERE rule IS NOT NULL
GROUP BY ALL

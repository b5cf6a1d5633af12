-- uses: checked_rows
SELECT table_name, raw_values, list_where(column_names, [rule IS NOT NULL FOR rule IN findings]) AS bad_columns
FROM checked_rows
WHERE list_count(findings) > 0

-- uses: member_months
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY branch_id, plan ORDER BY tenure_month) AS survival
FROM (
    SELECT branch_id, plan, date_diff('month', start_date, month)::INT AS tenure_month, count(*) AS at_risk,
           count(*) FILTER (ends) AS ended,
           count(*) FILTER (end_date IS NULL AND month = date_trunc('month', DATE '2025-02-28')) AS censored
    FROM member_months
    WHERE start_date <= DATE '2025-02-28'
    GROUP BY ALL
)

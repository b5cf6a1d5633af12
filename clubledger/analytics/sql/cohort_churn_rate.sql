-- uses: member_months
SELECT date_trunc('month', start_date)::DATE AS cohort, branch_id, plan,
       date_diff('month', start_date, month)::INT AS cohort_period,
       count(*) AS at_risk, count(*) FILTER (ends) AS churned,
       ((20000 * churned + at_risk) // (2 * at_risk) * 0.01)::DECIMAL(18, 2) AS churn_rate
FROM member_months
GROUP BY cohort, branch_id, plan, cohort_period

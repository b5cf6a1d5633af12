SELECT month::DATE AS month, year(month)::INT AS year, rpad(monthname(month), 9, ' ') AS month_name
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)),
                                  max(ifnull(end_date, DATE '2025-02-28')), INTERVAL 1 MONTH)) AS month
    FROM gym_subscriptions
)

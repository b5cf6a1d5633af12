-- Each of those memberships in every month it touches, through the snapshot's.
-- uses: member_spans
SELECT *, start_date < month AS carried_in, ifnull(end_date <= last_day(month), false) AS ends
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), ifnull(end_date, DATE '2025-02-28'),
                                     INTERVAL 1 MONTH))::DATE AS month
    FROM member_spans
)

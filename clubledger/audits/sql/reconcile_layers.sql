-- uses: rep_average_workouts_active_user, rep_cohort_engagement, rep_cohort_ltv_user
WITH months AS (
    SELECT date_trunc('month', workout_date)::DATE AS month FROM gym_workouts
    UNION SELECT date_trunc('month', start_date)::DATE FROM gym_subscriptions
),
figures AS (
    SELECT month,
           (SELECT count(*) FROM gym_workouts WHERE date_trunc('month', workout_date) = m.month) AS staged_workouts,
           (SELECT ifnull(sum(total_workouts), 0)::BIGINT FROM rep_average_workouts_active_user
            WHERE month = m.month) AS reported_workouts,
           (SELECT ifnull(sum(total_workouts), 0)::BIGINT FROM rep_cohort_engagement
            WHERE cohort + to_months(cohort_period) = m.month) AS cohort_workouts,
           (SELECT ifnull(sum(price), 0)::DECIMAL(30, 2) FROM gym_subscriptions
            WHERE date_trunc('month', start_date) = m.month) AS staged_revenue,
           (SELECT ifnull(sum(total_revenue_period), 0)::DECIMAL(30, 2) FROM rep_cohort_ltv_user
            WHERE cohort + to_months(cohort_period) = m.month) AS cohort_revenue
    FROM months AS m
)
SELECT *, staged_workouts = reported_workouts AND staged_workouts = cohort_workouts
          AND staged_revenue = cohort_revenue AS balanced
FROM figures

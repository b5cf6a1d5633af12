WITH subscribed AS (
    SELECT *, (SELECT min(start_date) FROM gym_subscriptions AS b
               WHERE b.user_id = u.user_id AND start_date - signup_date BETWEEN 0 AND 30) AS day_zero
    FROM gym_users AS u
),
trained AS (
    SELECT *,
           EXISTS (FROM gym_workouts WHERE user_id = s.user_id AND workout_date - day_zero BETWEEN 0 AND 14) AS early,
           EXISTS (FROM gym_workouts WHERE user_id = s.user_id AND workout_date - day_zero BETWEEN 60 AND 89) AS late
    FROM subscribed AS s
)
SELECT date_trunc('month', signup_date)::DATE AS signup_month, branch_id, count(*) AS signups,
       count(day_zero) AS subscribed, count(*) FILTER (early) AS activated, count(*) FILTER (early AND late) AS retained
FROM trained
GROUP BY ALL

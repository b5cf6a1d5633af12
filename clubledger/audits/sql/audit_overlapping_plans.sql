-- uses: paid_days
SELECT user_id, count(*)::INT AS overlap_days, min(day) AS first_overlap, max(day) AS last_overlap,
       max(plans)::INT AS max_plans
FROM (SELECT user_id, day, count(plan) AS plans FROM paid_days GROUP BY ALL HAVING plans > 1)
GROUP BY ALL

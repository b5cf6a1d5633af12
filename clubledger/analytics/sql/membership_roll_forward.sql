-- uses: member_months
SELECT month, branch_id, plan, count(*) FILTER (carried_in) AS opening, count(*) FILTER (NOT carried_in) AS joined,
       count(*) FILTER (ends) AS lost, count(*) FILTER (NOT ends) AS closing
FROM member_months
GROUP BY ALL

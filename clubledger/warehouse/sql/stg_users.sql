-- uses: checked_users
SELECT user_id, name, email, signup_date, branch_id, gender, age_group FROM checked_users WHERE list_count(findings) = 0

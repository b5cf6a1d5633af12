-- The memberships of known users that don't end before they start.
-- uses: core_memberships
SELECT * FROM core_memberships JOIN gym_users USING (user_id) WHERE ifnull(end_date >= start_date, true)

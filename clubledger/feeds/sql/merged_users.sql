-- uses: upsert_users
SELECT * EXCLUDE (action) FROM upsert_users

-- uses: current_users
WITH actions AS (
    SELECT
        email,
        CASE WHEN written_at IS NULL THEN 'inserted' WHEN msg_ts >= written_at THEN 'updated' ELSE 'kept' END
            AS merge_action
    FROM stored_profiles FULL JOIN current_users USING (email)
)
SELECT
    gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat,
    written_at, merge_action
FROM stored_profiles JOIN actions USING (email)
WHERE merge_action = 'kept'
UNION ALL
SELECT
    gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat,
    msg_ts, merge_action
FROM current_users JOIN actions USING (email)
WHERE merge_action <> 'kept'

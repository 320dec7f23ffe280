-- uses: parsed_messages
SELECT
    translate(nullif(trim(email, ' '), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS subject_email,
    * EXCLUDE (email)
FROM (
    SELECT email, 'stored_profiles' AS dataset, email AS record_ref, written_at AS recorded_at, nat, city
    FROM stored_profiles
    UNION ALL
    SELECT profile.email, 'fetched_users', fetch_id::VARCHAR, fetched_at, profile.nat, profile.location.city
    FROM fetched_users
    UNION ALL
    SELECT email, 'profile_messages', msg_partition || ':' || msg_offset, msg_ts, nat, city FROM parsed_messages
)

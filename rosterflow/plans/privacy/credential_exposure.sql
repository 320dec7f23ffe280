-- uses: parsed_messages
SELECT * EXCLUDE (latest_password), count(*) OVER (PARTITION BY latest_password) - 1 AS shared_with
FROM (
    SELECT
        login_uuid AS account_uuid,
        last(email ORDER BY msg_ts, msg_partition, msg_offset) AS email,
        count(*) AS messages,
        count(DISTINCT login_password) AS passwords,
        min(msg_ts) AS first_exposed,
        max(msg_ts) AS last_exposed,
        last(login_password ORDER BY msg_ts, msg_partition, msg_offset) AS latest_password
    FROM parsed_messages
    WHERE trim(login_uuid, ' ') <> '' AND trim(login_password, ' ') <> ''
    GROUP BY login_uuid
)

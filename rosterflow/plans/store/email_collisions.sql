-- uses: accepted_messages
SELECT
    email,
    count(DISTINCT login_uuid) AS accounts,
    count(*) AS messages,
    count(*) FILTER (login_uuid <> uuid_before) AS takeovers,
    first(login_uuid ORDER BY msg_ts, msg_partition, msg_offset) AS first_uuid,
    last(login_uuid ORDER BY msg_ts, msg_partition, msg_offset) AS last_uuid
FROM (
    SELECT *, lag(login_uuid) OVER (PARTITION BY email ORDER BY msg_ts, msg_partition, msg_offset) AS uuid_before
    FROM accepted_messages
    WHERE trim(login_uuid, ' ') <> ''
)
GROUP BY email
HAVING accounts > 1

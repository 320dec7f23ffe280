-- uses: parsed_messages
SELECT
    fetch_id,
    CASE
        WHEN profile IS NULL THEN 'failed'
        WHEN coalesce(trim(profile.login.uuid, ' '), '') = '' THEN 'untraceable'
        WHEN msg_ts IS NULL THEN 'lost'
        WHEN msg_ts <= fetched_at + INTERVAL 60 SECOND THEN 'delivered'
        ELSE 'delayed'
    END AS status,
    msg_partition,
    msg_offset,
    (epoch_us(msg_ts) - epoch_us(fetched_at)) // 1000 AS delay_ms
FROM fetched_users
LEFT JOIN (SELECT * FROM parsed_messages WHERE trim(login_uuid, ' ') <> '')
    ON login_uuid = profile.login.uuid AND msg_ts >= fetched_at
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY msg_ts, msg_partition, msg_offset) = 1

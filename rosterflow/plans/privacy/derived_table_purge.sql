-- uses: parsed_messages, erased_positions, stream_profile_changes, stream_new_users
WITH judged AS (
    SELECT
        msg_partition, msg_offset, msg_ts, email, accepted,
        msg_ts >= TIMESTAMP '2023-12-02' AND erased_positions.msg_offset IS NULL AS stays
    FROM parsed_messages LEFT JOIN erased_positions USING (msg_partition, msg_offset)
),
compared AS (
    FROM judged
    WHERE accepted
    QUALIFY stays AND lag(stays) OVER (PARTITION BY email ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT
    if(accepted, 'sent_profiles', 'quarantine') AS dataset,
    msg_partition, msg_offset, '' AS column_name, msg_ts, if(accepted, email, NULL) AS email
FROM judged
WHERE stays
UNION ALL
SELECT 'changes', msg_partition, msg_offset, column_name, changed_at, email
FROM stream_profile_changes SEMI JOIN compared USING (msg_partition, msg_offset)
UNION ALL
SELECT 'new_users', msg_partition, msg_offset, '', msg_ts, email
FROM judged SEMI JOIN stream_new_users USING (msg_partition, msg_offset)
WHERE stays

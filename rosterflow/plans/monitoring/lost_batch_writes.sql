-- uses: log_parse, accepted_messages, current_users, message_batches
WITH reports AS (SELECT message FROM log_parse WHERE component = 'store'),
lost AS (
    SELECT batch_id
    FROM (SELECT batch_id FROM batch_offsets GROUP BY batch_id HAVING count(committed_at) = count(*))
    WHERE EXISTS (FROM reports WHERE starts_with(message, 'batch ' || batch_id || ' failed'))
        AND NOT EXISTS (FROM reports WHERE starts_with(message, 'batch ' || batch_id || ' written'))
)
SELECT msg_partition, msg_offset, batch_id, m.email, u.email IS NOT NULL AS needs_rewrite
FROM accepted_messages m
JOIN message_batches USING (msg_partition, msg_offset)
JOIN lost USING (batch_id)
LEFT JOIN current_users u USING (msg_partition, msg_offset)

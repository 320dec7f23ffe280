-- uses: parsed_messages, message_batches
SELECT
    batch_id,
    count(msg_ts) AS messages,
    count(*) FILTER (p.accepted) AS accepted,
    count(*) FILTER (NOT p.accepted) AS rejected,
    count(*) FILTER (p.accepted AND full_name IS NULL) AS null_full_name,
    count(*) FILTER (p.accepted AND age IS NULL) AS null_age,
    count(*) FILTER (p.accepted AND street IS NULL) AS null_street,
    count(*) FILTER (p.accepted AND postcode IS NULL) AS null_postcode,
    count(*) FILTER (p.accepted AND timezone IS NULL) AS null_timezone,
    is_committed
FROM (SELECT batch_id, count(committed_at) = count(*) AS is_committed FROM batch_offsets GROUP BY batch_id)
LEFT JOIN message_batches USING (batch_id)
LEFT JOIN parsed_messages p USING (msg_partition, msg_offset)
GROUP BY batch_id, is_committed

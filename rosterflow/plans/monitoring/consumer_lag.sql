-- uses: distinct_messages, partition_progress
SELECT
    msg_partition,
    committed_offset,
    planned_offset,
    max(msg_offset) + 1 AS topic_end_offset,
    count(msg_offset) FILTER (is_pending) AS pending_messages,
    coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
    min(msg_ts) FILTER (is_pending) AS oldest_pending_ts
FROM (
    SELECT *, committed_offset IS NULL OR msg_offset >= committed_offset AS is_pending
    FROM distinct_messages FULL JOIN partition_progress USING (msg_partition)
)
GROUP BY ALL

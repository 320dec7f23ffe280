SELECT
    msg_partition,
    max(end_offset) FILTER (committed_at IS NOT NULL) AS committed_offset,
    max(end_offset) AS planned_offset
FROM batch_offsets
GROUP BY msg_partition

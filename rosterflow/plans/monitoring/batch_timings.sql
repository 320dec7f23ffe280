WITH ranges AS (
    SELECT
        *,
        (
            SELECT max(end_offset) FROM batch_offsets e
            WHERE e.msg_partition = b.msg_partition AND e.batch_id < b.batch_id
        ) AS start_offset
    FROM batch_offsets b
),
batches AS (
    SELECT
        batch_id,
        min(planned_at) AS planned_at,
        if(bool_and(committed_at IS NOT NULL), max(committed_at), NULL) AS committed_at,
        sum(if(end_offset > start_offset, end_offset - start_offset, 0))::BIGINT AS offsets_read
    FROM ranges
    GROUP BY batch_id
)
SELECT
    *,
    floor((epoch_us(committed_at) - epoch_us(planned_at)) / 1000)::BIGINT AS duration_ms,
    if(duration_ms > 0, offsets_read / duration_ms * 1000, NULL) AS offsets_per_second,
    floor((epoch_us(planned_at) - epoch_us(lag(committed_at) OVER (ORDER BY batch_id))) / 1000)::BIGINT AS idle_ms
FROM batches

SELECT *, (epoch_us(high_water_ts) - epoch_us(msg_ts)) // 1000 AS late_ms
FROM (
    SELECT
        *,
        max(msg_ts) OVER (
            PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_water_ts
    FROM (SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM profile_messages)
)
WHERE msg_ts < high_water_ts - INTERVAL 60 SECOND

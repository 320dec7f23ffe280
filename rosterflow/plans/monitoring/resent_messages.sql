SELECT
    msg_partition,
    msg_offset,
    lag(msg_partition) OVER copies AS previous_partition,
    lag(msg_offset) OVER copies AS previous_offset,
    (epoch_us(msg_ts) - epoch_us(lag(msg_ts) OVER copies)) // 1000 AS gap_ms
FROM (SELECT DISTINCT * FROM profile_messages WHERE octet_length(msg_value) > 0)
WINDOW copies AS (PARTITION BY msg_value ORDER BY msg_ts, msg_partition, msg_offset)
QUALIFY gap_ms < 5000

-- uses: distinct_messages
SELECT
    hour_start,
    (SELECT count(*) FROM distinct_messages WHERE date_trunc('hour', msg_ts) = hour_start) AS actual,
    (SELECT count(*) FROM distinct_messages WHERE date_trunc('hour', msg_ts) = hour_start - INTERVAL 7 DAY)
        AS week_before
FROM range(TIMESTAMP '2023-12-25', TIMESTAMP '2024-01-01', INTERVAL 1 HOUR) hours(hour_start)

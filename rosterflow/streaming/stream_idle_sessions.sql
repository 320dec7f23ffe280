-- uses: distinct_messages
WITH marked AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_ts) + INTERVAL 15 SECOND AS opens
    FROM distinct_messages
)
SELECT
    msg_partition,
    min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msg_partition ORDER BY msg_ts) AS session_no FROM marked)
GROUP BY msg_partition, session_no

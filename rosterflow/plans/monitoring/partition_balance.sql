WITH keys AS (
    SELECT msg_partition, msg_key, count(DISTINCT msg_offset) AS n FROM profile_messages GROUP BY ALL
)
SELECT
    msg_partition,
    sum(n)::BIGINT AS messages,
    sum(if(msg_key IS NULL, n, 0))::BIGINT AS unkeyed_messages,
    count(msg_key) AS distinct_keys,
    first(try(decode(msg_key)) ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
    max(if(msg_key IS NULL, 0, n)) AS top_key_messages,
    sum(n) / (SELECT sum(n) / count(DISTINCT msg_partition) FROM keys) AS relative_load
FROM keys
GROUP BY msg_partition

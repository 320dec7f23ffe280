-- uses: partition_progress, log_parse
WITH old_files AS (SELECT log_file FROM log_parse GROUP BY log_file HAVING max(logged_at) < DATE '2023-12-02'),
decisions AS (
    SELECT 'profile_messages' AS dataset, msg_ts < DATE '2023-12-02' AND (msg_offset < committed_offset) IS TRUE AS goes
    FROM profile_messages LEFT JOIN partition_progress USING (msg_partition)
    UNION ALL
    SELECT 'fetched_users', fetched_at < DATE '2023-12-02' FROM fetched_users
    UNION ALL
    SELECT 'log_lines', log_file IN (FROM old_files) FROM log_lines
)
SELECT dataset, count(*) FILTER (NOT goes) AS kept, count(*) FILTER (goes) AS deleted
FROM unnest(['profile_messages', 'fetched_users', 'log_lines']) AS datasets (dataset)
LEFT JOIN decisions USING (dataset)
GROUP BY dataset

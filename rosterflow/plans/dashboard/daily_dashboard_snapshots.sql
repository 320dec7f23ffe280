-- uses: accepted_messages
WITH snapshots AS (
    SELECT snapshot_date, nat, age
    FROM (SELECT DISTINCT msg_ts::DATE AS snapshot_date FROM accepted_messages)
    JOIN accepted_messages ON msg_ts::DATE <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, email ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT snapshot_date, nat, count(*) AS users, avg(age) AS avg_age FROM snapshots GROUP BY ALL

-- uses: accepted_messages
SELECT date_trunc('hour', msg_ts) AS window_start, nat, count(*) AS user_count, avg(age) AS avg_age
FROM accepted_messages
GROUP BY ALL

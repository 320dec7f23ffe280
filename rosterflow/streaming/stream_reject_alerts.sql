-- uses: parsed_messages
SELECT
    time_bucket(INTERVAL 15 MINUTE, msg_ts) - to_minutes(15 * quarters_back) AS window_start,
    count(*) AS messages,
    count(*) FILTER (NOT accepted) AS rejected,
    rejected / messages AS reject_share
FROM parsed_messages, range(4) windows(quarters_back)
GROUP BY window_start
HAVING messages >= 5 AND reject_share > 0.25

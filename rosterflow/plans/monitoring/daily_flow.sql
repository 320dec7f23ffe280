-- uses: parsed_messages, log_parse
WITH happenings AS (
    SELECT 'fetch' AS stage, fetched_at AS moment, profile IS NULL AS went_wrong FROM fetched_users
    UNION ALL
    SELECT 'message', msg_ts, NOT accepted FROM parsed_messages
    UNION ALL
    SELECT 'batch', min(planned_at), count(committed_at) < count(*) FROM batch_offsets GROUP BY batch_id
    UNION ALL
    SELECT 'log', logged_at, true FROM log_parse WHERE log_level = 'ERROR' AND logged_at IS NOT NULL
)
SELECT
    moment::DATE AS flow_date,
    count(*) FILTER (stage = 'fetch') AS fetches,
    count(*) FILTER (stage = 'fetch' AND went_wrong) AS failed_fetches,
    count(*) FILTER (stage = 'message') AS messages,
    count(*) FILTER (stage = 'message' AND went_wrong) AS rejected_messages,
    count(*) FILTER (stage = 'batch') AS batches,
    count(*) FILTER (stage = 'batch' AND went_wrong) AS uncommitted_batches,
    count(*) FILTER (stage = 'log') AS logged_errors
FROM happenings
GROUP BY flow_date

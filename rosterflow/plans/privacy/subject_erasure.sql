-- uses: named_requests, held_records
SELECT
    subject_email,
    requests,
    erase_until,
    count(*) FILTER (recorded_at <= erase_until AND dataset = 'stored_profiles') AS stored_deleted,
    count(*) FILTER (recorded_at <= erase_until AND dataset = 'fetched_users') AS fetches_deleted,
    count(*) FILTER (recorded_at <= erase_until AND dataset = 'profile_messages') AS messages_deleted,
    count(*) FILTER (recorded_at > erase_until) AS records_left
FROM (
    SELECT subject_email, count(*) AS requests, max(requested_at) AS erase_until
    FROM named_requests
    WHERE kind = 'erase'
    GROUP BY subject_email
)
LEFT JOIN held_records USING (subject_email)
GROUP BY ALL

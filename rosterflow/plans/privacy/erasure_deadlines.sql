-- uses: named_requests, held_records
WITH unmet AS (
    SELECT subject_email, count(DISTINCT (dataset, record_ref)) AS records_held, min(requested_at) AS requested_at
    FROM named_requests JOIN held_records USING (subject_email)
    WHERE kind = 'erase' AND recorded_at <= requested_at
    GROUP BY subject_email
)
SELECT *, (requested_at + INTERVAL 1 MONTH)::DATE AS due_on, (due_on - DATE '2024-01-01')::INT AS days_left
FROM unmet

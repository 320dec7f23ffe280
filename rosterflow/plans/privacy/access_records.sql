-- uses: named_requests, held_records
SELECT * REPLACE (coalesce(dataset, 'none') AS dataset, coalesce(record_ref, '') AS record_ref)
FROM (SELECT DISTINCT subject_email FROM named_requests WHERE kind = 'access')
LEFT JOIN held_records USING (subject_email)

-- uses: named_requests
SELECT subject_email, max(requested_at) AS erase_until FROM named_requests WHERE kind = 'erase' GROUP BY subject_email

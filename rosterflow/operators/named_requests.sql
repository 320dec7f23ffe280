SELECT
    translate(nullif(trim(email, ' '), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS subject_email,
    request_id,
    kind,
    requested_at
FROM subject_requests
WHERE subject_email IS NOT NULL

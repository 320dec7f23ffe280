-- uses: accepted_messages, birth_dates
SELECT
    msg_partition,
    msg_offset,
    birth_date,
    age AS reported_age,
    actual_age,
    CASE
        WHEN birth_date > DATE '2024-01-01' THEN 'future'
        WHEN birth_date IS NULL OR age IS NULL THEN 'missing'
        WHEN age <> actual_age THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM accepted_messages LEFT JOIN birth_dates USING (birthdate)

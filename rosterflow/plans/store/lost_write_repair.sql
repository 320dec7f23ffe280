-- uses: lost_batch_writes, accepted_messages, named_requests
WITH latest AS (
    SELECT * FROM accepted_messages SEMI JOIN lost_batch_writes USING (msg_partition, msg_offset)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT
    gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat,
    msg_ts AS written_at, msg_partition, msg_offset
FROM latest m
WHERE NOT EXISTS (FROM stored_profiles s WHERE s.email = m.email AND s.written_at > m.msg_ts)
    AND NOT EXISTS (
        FROM named_requests r
        WHERE r.kind = 'erase' AND r.subject_email = m.subject_email AND r.requested_at >= m.msg_ts
    )

-- uses: accepted_messages, named_requests
SELECT gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat, msg_ts
FROM accepted_messages m
WHERE NOT EXISTS (
    FROM named_requests r WHERE kind = 'erase' AND r.subject_email = m.subject_email AND requested_at >= msg_ts
)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1

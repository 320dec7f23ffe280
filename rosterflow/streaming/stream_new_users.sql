-- uses: accepted_messages
SELECT email, msg_ts AS first_seen, msg_partition, msg_offset, full_name, nat
FROM accepted_messages ANTI JOIN stored_profiles USING (email)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY msg_ts, msg_partition, msg_offset) = 1

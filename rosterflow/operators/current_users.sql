-- uses: accepted_messages
SELECT * FROM accepted_messages
QUALIFY row_number() OVER (PARTITION BY email ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1

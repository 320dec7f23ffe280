-- uses: accepted_messages, current_users
WITH accounts AS (
    SELECT * FROM accepted_messages
    QUALIFY row_number() OVER (PARTITION BY login_uuid ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT
    u.email,
    login_uuid AS account_uuid,
    a.email AS current_email,
    u.msg_ts AS last_used_at,
    a.msg_ts AS current_seen_at
FROM current_users u JOIN accounts a USING (login_uuid)
WHERE trim(login_uuid, ' ') <> '' AND u.email <> a.email

-- uses: parsed_messages, erasure_limits
WITH concerns AS (
    SELECT
        msg_partition,
        msg_offset,
        msg_ts,
        unnest(if(
            email IS NULL,
            regexp_extract_all(
                coalesce(body_text, regexp_replace(msg_value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g')),
                '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'
            ),
            [email]
        )) AS email
    FROM parsed_messages
)
SELECT DISTINCT msg_partition, msg_offset
FROM concerns JOIN erasure_limits
    ON subject_email = translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE msg_ts <= erase_until

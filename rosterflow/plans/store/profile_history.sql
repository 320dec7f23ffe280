-- uses: accepted_messages
WITH marked AS (
    SELECT
        *,
        lag(flat_row) OVER (PARTITION BY email ORDER BY msg_ts, msg_partition, msg_offset)
            IS DISTINCT FROM flat_row AS opens
    FROM (
        SELECT *, (gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, nat) AS flat_row
        FROM accepted_messages
    )
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY email ORDER BY msg_ts, msg_partition, msg_offset) AS version_no
    FROM marked
),
versions AS (
    SELECT
        gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat,
        version_no, min(msg_ts) AS valid_from, count(*) AS messages
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (messages), lead(valid_from) OVER (PARTITION BY email ORDER BY version_no) AS valid_to, messages
FROM versions

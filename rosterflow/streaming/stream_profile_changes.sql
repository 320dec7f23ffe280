-- uses: accepted_messages
WITH cells AS (
    FROM (
        SELECT
            msg_ts, msg_partition, msg_offset, email,
            gender, full_name, birthdate, age::VARCHAR AS age, street, city, state, country,
            postcode::VARCHAR AS postcode, timezone, nat
        FROM accepted_messages
    )
    UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, nat)
    )
)
SELECT
    msg_partition,
    msg_offset,
    column_name,
    email,
    msg_ts AS changed_at,
    lag(value) OVER in_order AS old_value,
    value AS new_value
FROM cells
WINDOW in_order AS (PARTITION BY email, column_name ORDER BY msg_ts, msg_partition, msg_offset)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value

-- uses: accepted_messages
SELECT
    msg_partition,
    msg_offset,
    email,
    concat_ws(', ', street, city, state, postcode, country) AS address,
    list_count([street, city, state, postcode::VARCHAR, country])::INT AS parts_present
FROM accepted_messages

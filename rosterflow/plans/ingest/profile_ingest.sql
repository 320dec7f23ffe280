-- uses: accepted_messages
SELECT
    msg_partition, msg_offset,
    gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat
FROM accepted_messages

-- uses: parsed_documents, accepted_messages
SELECT
    msg_partition, msg_offset, wrapper,
    gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat
FROM parsed_documents ANTI JOIN accepted_messages USING (msg_partition, msg_offset)
WHERE accepted

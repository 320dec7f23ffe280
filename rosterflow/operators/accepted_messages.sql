-- uses: parsed_messages
SELECT * FROM parsed_messages WHERE accepted

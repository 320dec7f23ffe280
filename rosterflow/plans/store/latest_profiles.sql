-- uses: current_users
SELECT
    gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat,
    msg_ts, msg_partition, msg_offset
FROM current_users

WITH keyed AS (
    SELECT
        * EXCLUDE (email),
        email AS source_email,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM stored_profiles
)
SELECT
    gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat,
    written_at, source_email, count(*) OVER (PARTITION BY email) AS merged_rows
FROM keyed
QUALIFY row_number() OVER (PARTITION BY email ORDER BY written_at DESC, source_email) = 1

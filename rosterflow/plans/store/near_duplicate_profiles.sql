WITH people AS (
    SELECT
        email,
        country,
        left(birthdate, 10) AS birth_day,
        regexp_extract_all(translate(full_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '(?s).')
            AS letters
    FROM stored_profiles
    WHERE full_name IS NOT NULL AND length(birthdate) >= 10
)
-- DuckDB counts edits in bytes, so every letter of a pair is first renamed to a one-byte character.
SELECT
    a.email AS email_a,
    b.email AS email_b,
    levenshtein(
        coalesce(array_to_string([chr(list_position(a.letters, c)) FOR c IN a.letters], ''), ''),
        coalesce(array_to_string([chr(coalesce(list_position(a.letters, c), 127)) FOR c IN b.letters], ''), '')
    )::INT AS name_distance
FROM people a JOIN people b USING (country, birth_day)
WHERE a.email < b.email AND name_distance <= 2

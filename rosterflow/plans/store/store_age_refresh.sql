-- uses: birth_dates
SELECT
    gender, full_name, birthdate, coalesce(actual_age, s.age) AS age, street, city, state, country, postcode,
    timezone, email, nat, written_at, s.age AS previous_age
FROM stored_profiles s LEFT JOIN birth_dates USING (birthdate)

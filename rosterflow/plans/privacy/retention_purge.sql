-- uses: retention_classify
SELECT gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat, written_at
FROM stored_profiles JOIN retention_classify USING (email)
WHERE decision = 'keep'

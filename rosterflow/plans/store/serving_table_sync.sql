-- uses: judged_profiles
WITH served AS (
    SELECT gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat
    FROM stored_profiles
    WHERE email <> ''
),
target AS (
    SELECT gender, full_name, birthdate, age, street, city, state, country, postcode, timezone, email, nat
    FROM judged_profiles
    WHERE email <> '' AND NOT is_erased AND written_at >= TIMESTAMP '2023-01-01'
)
SELECT *, if(email IN (SELECT email FROM served), 'update', 'insert') AS sync_action, NULL::VARCHAR AS delete_reason
FROM (FROM target EXCEPT FROM served)
UNION ALL BY NAME
SELECT email, 'delete' AS sync_action, if(is_erased, 'erased', 'expired') AS delete_reason
FROM judged_profiles SEMI JOIN served USING (email) ANTI JOIN target USING (email)

-- uses: accepted_messages
SELECT
    birthdate,
    CASE WHEN regexp_matches(birthdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthdate NOT LIKE '0000%'
        THEN TRY_CAST(left(birthdate, 10) AS DATE)
    END AS birth_date,
    CASE WHEN birth_date <= DATE '2024-01-01'
        THEN (2024 - year(birth_date) - if(strftime(birth_date, '%m-%d') > '01-01', 1, 0))::INT
    END AS actual_age
FROM (SELECT birthdate FROM accepted_messages UNION SELECT birthdate FROM stored_profiles)

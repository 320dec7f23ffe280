WITH people AS (
    SELECT gender, if(age >= 0, age // 10 * 10, NULL) AS age_band, country, state, city FROM stored_profiles
),
by_city AS (SELECT *, count(*) OVER (PARTITION BY gender, age_band, country, state, city) AS users FROM people),
by_state AS (
    SELECT gender, age_band, country, state, count(*) OVER (PARTITION BY gender, age_band, country, state) AS users
    FROM by_city WHERE by_city.users < 5
),
by_country AS (
    SELECT gender, age_band, country, count(*) OVER (PARTITION BY gender, age_band, country) AS users
    FROM by_state WHERE by_state.users < 5
),
country_only AS (
    SELECT country, count(*) OVER (PARTITION BY country) AS users FROM by_country WHERE by_country.users < 5
)
SELECT DISTINCT *
FROM (
    SELECT 1 AS stage, * FROM by_city
    UNION ALL BY NAME SELECT 2 AS stage, * FROM by_state
    UNION ALL BY NAME SELECT 3 AS stage, * FROM by_country
    UNION ALL BY NAME SELECT 4 AS stage, * FROM country_only
)
WHERE users >= 5

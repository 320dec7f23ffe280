SELECT
    (3 - grouping(country) - grouping(state) - grouping(city))::INT AS depth,
    country,
    state,
    city,
    count(*) AS users,
    avg(age) AS avg_age,
    count(DISTINCT nat) AS nationalities,
    count(*) - count(postcode) AS without_postcode
FROM stored_profiles
GROUP BY ROLLUP (country, state, city)
HAVING users > 0

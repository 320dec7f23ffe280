-- uses: birth_dates
SELECT
    gender,
    if(actual_age >= 90, 90, actual_age // 10 * 10) AS band_start,
    count(*) AS users,
    count(*) / (SELECT count(*) FROM stored_profiles) AS share,
    count(*) FILTER (age <> actual_age) AS stale_ages
FROM stored_profiles LEFT JOIN birth_dates USING (birthdate)
GROUP BY gender, band_start

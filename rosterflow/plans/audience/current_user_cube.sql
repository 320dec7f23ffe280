-- uses: current_users
SELECT
    nat,
    gender,
    count(*) AS users,
    avg(age) AS avg_age,
    min(age) AS min_age,
    max(age) AS max_age,
    median(age)::DOUBLE AS median_age
FROM current_users
GROUP BY CUBE (nat, gender)
HAVING users > 0

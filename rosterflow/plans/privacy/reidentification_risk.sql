-- uses: current_users
WITH users AS (SELECT gender, nat, age, if(email LIKE '%@%', email_domain, NULL) AS email_domain FROM current_users),
group_sizes AS (
    SELECT
        count(*) OVER (PARTITION BY gender) AS "gender",
        count(*) OVER (PARTITION BY gender, nat) AS "gender,nat",
        count(*) OVER (PARTITION BY gender, nat, age) AS "gender,nat,age",
        count(*) OVER (PARTITION BY gender, nat, age, email_domain) AS "gender,nat,age,email_domain"
    FROM users
)
SELECT
    known_columns,
    count(*) AS users,
    count(*) FILTER (size = 1) AS unique_users,
    count(*) FILTER (size < 5) AS users_at_risk,
    avg(1 / size) AS guess_rate
FROM (UNPIVOT group_sizes ON COLUMNS(*) INTO NAME known_columns VALUE size)
GROUP BY known_columns

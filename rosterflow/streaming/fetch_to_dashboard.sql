WITH counted AS (
    SELECT nat, string_split(email, '@')[-1] AS email_domain, dob.age
    FROM (SELECT unnest(profile) FROM fetched_users)
    WHERE COLUMNS(* EXCLUDE (registered)) IS NOT NULL
)
SELECT
    'average_age' AS chart,
    'all' AS group_label,
    avg(age) AS amount,
    NULL::DOUBLE AS share,
    printf('Average Age: %.2f years', avg(age)) AS caption
FROM counted
UNION ALL
SELECT 'nationality_bar', nat, count(*), count(*) / sum(count(*)) OVER (), NULL FROM counted GROUP BY nat
UNION ALL
SELECT 'domain_pie', email_domain, count(*), count(*) / sum(count(*)) OVER (), NULL FROM counted GROUP BY email_domain

-- uses: current_users
SELECT
    nat,
    row_number() OVER (PARTITION BY nat ORDER BY users DESC, email_domain)::INT AS domain_rank,
    email_domain,
    users,
    users / sum(users) OVER (PARTITION BY nat) AS share
FROM (SELECT nat, email_domain, count(*) AS users FROM current_users GROUP BY ALL)
QUALIFY domain_rank <= 3

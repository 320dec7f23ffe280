-- uses: accepted_messages
SELECT
    count(age) AS age_count,
    coalesce(sum(age), 0)::BIGINT AS age_sum,
    count(*) AS nationality_total,
    count(*) AS domain_total,
    count(DISTINCT nat) AS nationalities,
    count(DISTINCT email_domain) AS domains
FROM accepted_messages

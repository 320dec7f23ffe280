-- uses: accepted_messages
SELECT email_domain, count(*) AS domain_count FROM accepted_messages GROUP BY email_domain

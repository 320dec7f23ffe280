-- uses: named_requests, subject_links
WITH RECURSIVE reached (subject_email, hops, requester_email) USING KEY (subject_email) AS (
    SELECT DISTINCT subject_email, 0, subject_email FROM named_requests WHERE kind = 'erase'
    UNION ALL
    SELECT b, min(hops) + 1, min(requester_email)
    FROM reached JOIN subject_links ON a = subject_email
    WHERE b NOT IN (SELECT subject_email FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached

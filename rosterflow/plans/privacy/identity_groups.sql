-- uses: accepted_messages, subject_links
WITH RECURSIVE reachable (subject_email, other) AS (
    SELECT subject_email, subject_email FROM accepted_messages WHERE subject_email IS NOT NULL
    UNION
    SELECT subject_email, b FROM reachable JOIN subject_links ON a = other
)
SELECT subject_email, min(other) AS group_email, count(*) AS group_size FROM reachable GROUP BY subject_email

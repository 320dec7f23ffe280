-- uses: accepted_messages
SELECT sum(age) / count(age) AS avg_age, count(age) AS age_count, coalesce(sum(age), 0)::BIGINT AS age_sum
FROM accepted_messages

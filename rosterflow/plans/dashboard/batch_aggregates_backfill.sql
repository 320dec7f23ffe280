-- uses: accepted_messages, message_batches
WITH profiles AS (SELECT * FROM accepted_messages JOIN message_batches USING (msg_partition, msg_offset))
SELECT batch_id, 'average_age' AS collection_name, 'all' AS group_label, count(age) AS n, avg(age) AS avg_age
FROM (SELECT DISTINCT batch_id FROM batch_offsets) LEFT JOIN profiles USING (batch_id)
GROUP BY batch_id
UNION ALL
SELECT batch_id, 'user_count_by_nationality', nat, count(*), NULL FROM profiles GROUP BY batch_id, nat
UNION ALL
SELECT batch_id, 'common_email_domains', email_domain, count(*), NULL FROM profiles GROUP BY batch_id, email_domain

-- uses: aggregate_store_stream, current_users, parsed_messages
SELECT collection_name AS output_name, group_label, n, avg_age FROM aggregate_store_stream
UNION ALL
SELECT 'profiles', nat, count(*), avg(age) FROM current_users GROUP BY nat
UNION ALL
SELECT 'quarantine', 'all', count(*), NULL FROM parsed_messages WHERE NOT accepted

-- uses: judged_profiles, parsed_messages, erased_positions, aggregate_store_stream
SELECT 'profiles' AS output_name, email AS record_ref, written_at AS recorded_at, full_name, street
FROM judged_profiles
WHERE NOT is_erased
UNION ALL BY NAME
SELECT 'quarantine' AS output_name, msg_partition || ':' || msg_offset AS record_ref, msg_ts AS recorded_at
FROM parsed_messages ANTI JOIN erased_positions USING (msg_partition, msg_offset)
WHERE NOT accepted
UNION ALL BY NAME
SELECT collection_name AS output_name, group_label AS record_ref, n, avg_age FROM aggregate_store_stream

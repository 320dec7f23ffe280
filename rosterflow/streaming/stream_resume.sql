-- uses: parsed_messages, partition_progress, message_batches
SELECT
    msg_partition,
    msg_offset,
    batch_id AS replayed_batch_id,
    accepted,
    if(accepted, email, NULL) AS email,
    if(accepted, full_name, NULL) AS full_name
FROM parsed_messages
LEFT JOIN partition_progress USING (msg_partition)
LEFT JOIN message_batches USING (msg_partition, msg_offset)
WHERE committed_offset IS NULL OR msg_offset >= committed_offset

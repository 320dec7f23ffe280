-- uses: distinct_messages, message_batches
SELECT msg_ts::DATE AS msg_date, floor((epoch_us(committed_at) - epoch_us(msg_ts)) / 1000)::BIGINT AS delay_ms
FROM distinct_messages JOIN message_batches USING (msg_partition, msg_offset)
WHERE committed_at IS NOT NULL

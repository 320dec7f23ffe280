SELECT m.msg_partition, m.msg_offset, b.batch_id, b.committed_at
FROM profile_messages m JOIN batch_offsets b ON b.msg_partition = m.msg_partition AND b.end_offset > m.msg_offset
QUALIFY row_number() OVER (PARTITION BY m.msg_partition, m.msg_offset ORDER BY b.batch_id) = 1

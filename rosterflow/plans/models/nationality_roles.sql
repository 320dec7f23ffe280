-- uses: parsed_messages
SELECT
    msg_partition,
    msg_offset,
    CASE WHEN nat IS NULL THEN 'impute' WHEN msg_ts < TIMESTAMP '2023-12-18' THEN 'train' ELSE 'test' END AS row_role,
    nat AS actual_nat,
    country
FROM parsed_messages
WHERE accepted OR missing = ['nat']

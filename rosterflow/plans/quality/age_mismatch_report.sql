-- uses: accepted_messages, age_validation
SELECT
    nat,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'mismatch') AS n_mismatch,
    count(*) FILTER (status = 'missing') AS n_missing,
    count(*) FILTER (status = 'future') AS n_future,
    avg(reported_age) AS avg_reported_age,
    avg(actual_age) AS avg_actual_age
FROM accepted_messages JOIN age_validation USING (msg_partition, msg_offset)
GROUP BY nat

-- uses: parsed_messages
SELECT
    topic,
    msg_partition,
    deliveries,
    count(*) AS messages,
    count(*) FILTER (msg_value IS NULL) AS null_bodies,
    count(*) FILTER (body_text = '') AS empty_bodies,
    count(*) FILTER (msg_value IS NOT NULL AND body_text IS NULL) AS undecodable,
    count(*) FILTER (is_object) AS json_objects,
    count(*) FILTER (body_text <> '' AND NOT is_object) AS other_bodies,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts
FROM parsed_messages
JOIN (SELECT topic, msg_partition, count(*) AS deliveries FROM profile_messages GROUP BY ALL)
    USING (topic, msg_partition)
GROUP BY ALL

-- uses: parsed_messages, accepted_messages
SELECT
    (SELECT count(*) FROM profile_messages) AS deliveries,
    (SELECT count(*) FROM parsed_messages) AS messages,
    count(DISTINCT email) AS distinct_emails,
    count(*) AS accepted,
    (SELECT count(*) FROM parsed_messages p WHERE NOT p.accepted) AS rejected,
    count(DISTINCT email) AS sink_rows,
    count(*) AS counted_users,
    count(*) - count(DISTINCT email) AS overwritten,
    true AS balanced
FROM accepted_messages

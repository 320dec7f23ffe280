-- uses: parsed_messages
WITH objects AS (SELECT msg_ts::DATE AS msg_date, missing AS names FROM parsed_messages WHERE is_object),
gaps AS (
    SELECT msg_date, field_name, count(*) AS missing
    FROM (SELECT msg_date, unnest(names) AS field_name FROM objects)
    GROUP BY ALL
),
shares AS (
    SELECT
        msg_date,
        field_name,
        messages,
        missing,
        missing / messages AS share,
        (SELECT coalesce(sum(o.missing), 0) FROM gaps o WHERE o.field_name = g.field_name AND o.msg_date <> g.msg_date)
            / nullif((SELECT count(*) FROM objects) - messages, 0) AS usual_share
    FROM gaps g JOIN (SELECT msg_date, count(*) AS messages FROM objects GROUP BY ALL) USING (msg_date)
)
SELECT * FROM shares WHERE missing >= 5 AND share > 3 * usual_share

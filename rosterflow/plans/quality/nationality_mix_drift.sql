-- uses: accepted_messages, collection_documents
WITH baseline AS (
    SELECT group_label AS nat, sum(n) / sum(sum(n)) OVER () AS usual
    FROM collection_documents
    WHERE table_name = 'nationality_docs' AND is_last_try AND n > 0
    GROUP BY group_label
),
daily AS (
    SELECT *, n / sum(n) OVER (PARTITION BY msg_date) AS seen
    FROM (SELECT msg_ts::DATE AS msg_date, nat, count(*) AS n FROM accepted_messages GROUP BY ALL)
),
shares AS (
    SELECT msg_date, nat, sum(n) AS n, sum(seen) AS seen, sum(usual) AS usual
    FROM (SELECT * FROM daily UNION ALL BY NAME SELECT * FROM (SELECT DISTINCT msg_date FROM daily), baseline)
    GROUP BY ALL
)
SELECT
    msg_date,
    sum(n)::BIGINT AS messages,
    if(count(usual) > 0, sum(abs(coalesce(seen, 0) - coalesce(usual, 0))) / 2, NULL) AS distance,
    count(*) FILTER (usual IS NULL) AS new_labels
FROM shares
GROUP BY msg_date

WITH texts AS (
    SELECT doc_id, NULL::VARCHAR AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), places AS (
    SELECT doc_id, item_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest([words[first : first + 12] FOR first IN range(1, len(words) + 1)]) AS following
    FROM worded
), windows AS (
    SELECT DISTINCT item_id, following AS passage
    FROM places WHERE item_id IS NOT NULL AND len(following) = least(n_words, 13)
), stretches AS (
    SELECT doc_id, place, following[:size] AS passage
    FROM places, (SELECT DISTINCT len(passage) AS size FROM windows)
    WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit FROM stretches JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL

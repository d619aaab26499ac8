-- Every run of up to 10 words of a document is spelled out and joined to the items' windows.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT is_item, id, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND (len(run) = 10 OR place = 0)
), hits AS (
    SELECT d.id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS hit
    FROM runs d, (SELECT DISTINCT len(run) AS n FROM windows), windows w
    WHERE NOT d.is_item AND len(d.run) >= n AND d.run[:n] = w.run
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id

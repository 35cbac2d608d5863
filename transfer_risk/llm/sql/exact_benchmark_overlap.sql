WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM texts)
), windows AS (
    SELECT id::VARCHAR AS item, word, run, least(n_words, 10) AS width
    FROM runs WHERE is_item AND place <= greatest(n_words - 10, 0)
), hit_words AS (
    SELECT r.id, w.item, unnest(range(r.place, r.place + w.width)) AS place
    FROM runs r JOIN windows w ON r.word = w.word AND starts_with(r.run, w.run)
    WHERE NOT r.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(h.n_hit, 0) AS n_hit, coalesce(h.n_items, 0) AS n_items,
       sha256(coalesce(h.items, '')) AS items_sha256, h.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits h USING (id)
WHERE NOT is_item

WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), stretches AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, least(len(words), 10) AS size, unnest(words) AS word,
              unnest(range(len(words))) AS start FROM split)
), windows AS (
    SELECT id::VARCHAR AS item_id, size, ahead AS passage FROM stretches WHERE is_item AND len(ahead) = size
), hit_words AS (
    SELECT id, item_id, unnest(range(start, start + size)) AS place
    FROM (SELECT id, start, sizes.size, ahead[:sizes.size] AS passage
          FROM stretches, (SELECT DISTINCT size FROM windows) AS sizes WHERE NOT is_item)
    JOIN windows USING (size, passage)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hit_words USING (id)
GROUP BY id, n_words

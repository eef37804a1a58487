-- Per document: the words inside any occurrence of ten consecutive words of a benchmark item.
WITH lowered AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
),
placed AS (
  SELECT is_item, id, n_words, place, list(word) OVER (
    PARTITION BY is_item, copy ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM (SELECT is_item, id, copy, len(words) AS n_words, unnest(words) AS word,
               unnest(range(len(words))) AS place
        FROM (SELECT *, row_number() OVER () AS copy FROM lowered))
),
windows AS (
  SELECT id AS item_id, ahead AS words FROM placed
  WHERE is_item AND (place = 0 OR place + 10 <= n_words)
),
stretches AS (
  SELECT id AS doc_id, place, ahead[1:size] AS words
  FROM placed, (SELECT DISTINCT len(words) AS size FROM windows)
  WHERE NOT is_item
),
hits AS (
  SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
         array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
  FROM (SELECT doc_id, item_id, place + unnest(range(len(words))) AS hit
        FROM stretches JOIN windows USING (words))
  GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM lowered LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item

-- Per document: the places of the three most common license phrases.
WITH split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
),
placed AS (
  SELECT doc_id, place, string_agg(word || ' ', '') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
),
phrases(phrase, label) AS (
  VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
         ('cc by nc ', 'cc-by-nc')
),
found AS (
  SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
  FROM placed JOIN phrases ON starts_with(ahead, phrase)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)

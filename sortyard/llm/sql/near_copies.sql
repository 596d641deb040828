WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM split
), shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word,
    lead(word, 1) OVER reading, lead(word, 2) OVER reading, lead(word, 3) OVER reading) AS shingle
  FROM placed
  WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n_words - 3, 1)
), sized AS MATERIALIZED (
  SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
  SELECT a.doc_id AS one, b.doc_id AS other
  FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id

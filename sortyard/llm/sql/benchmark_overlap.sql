WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents
  UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), widths AS (
  SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
  SELECT is_item, id, width, unnest(list_transform(range(1, len(words) - width + 2),
    lambda i: {'place': i, 'content': array_to_string(words[i:i + width - 1], ' ')}),
    recursive := true)
  FROM split, widths
  WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
  SELECT d.id, CAST(b.id AS VARCHAR) AS item, unnest(range(d.place, d.place + d.width)) AS word
  FROM windows d JOIN windows b USING (content)
  WHERE NOT d.is_item AND b.is_item
), totals AS (
  SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item

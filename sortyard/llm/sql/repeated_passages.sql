-- Bytes are written as two hexadecimal digits each. A passage lies within two chunks of 200.
WITH split AS (
  SELECT doc_id, regexp_extract_all(hex(encode(text)), '.{1,400}') AS chunks FROM documents
), chunks AS (
  SELECT doc_id, unnest(chunks) AS chunk, 200 * generate_subscripts(chunks, 1) AS origin FROM split
), doubled AS (
  SELECT doc_id, origin, length(chunk) // 2 AS size,
    concat(chunk, lead(chunk) OVER (PARTITION BY doc_id ORDER BY origin)) AS digits
  FROM chunks
), passages AS (
  SELECT doc_id, origin + step AS place, substr(digits, 2 * step + 1, 400) AS passage
  FROM (SELECT *, unnest(range(size)) AS step FROM doubled)
), digests AS (
  SELECT doc_id, place, left(passage, 2) AS byte, length(passage) = 400 AS whole,
    md5_number(passage) AS digest
  FROM passages
), judged AS (
  SELECT doc_id, place, byte,
    CASE WHEN whole AND count(*) OVER (PARTITION BY digest) > 1 THEN place + 200 ELSE 0 END AS reach
  FROM digests
), covered AS (
  SELECT doc_id, place, byte, reach, coalesce(max(reach) OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM judged
)
SELECT doc_id, count(place) AS n_bytes,
  count(*) FILTER (place < greatest(reach, earlier)) AS n_removed,
  count(*) FILTER (earlier < place AND place < reach) AS n_spans,
  sha256(unhex(coalesce(
    string_agg(byte, '' ORDER BY place) FILTER (place >= greatest(reach, earlier)), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id

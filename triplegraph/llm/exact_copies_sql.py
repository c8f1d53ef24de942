"""Reference SQL (DuckDB) for the copies of each document's text."""

EXACT_COPIES_SQL = r"""
WITH keyed AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
), ranked AS (
  SELECT *,
         first_value(doc_id) OVER best AS keep_id,
         row_number() OVER best AS place,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM keyed
  WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id ASC NULLS LAST)
)
SELECT doc_id, keep_id, group_size, place = 1 AS kept, text_sha256 FROM ranked
"""

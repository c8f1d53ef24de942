"""Reference SQL (DuckDB) for documents without lines that an earlier one holds."""

FIRST_LINES_SQL = r"""
WITH numbered AS (
  SELECT row_number() OVER () AS row, doc_id, doc_id IS NULL AS no_id, coalesce(doc_id, 0) AS id,
         string_split(coalesce(text, ''), chr(10)) AS lines
  FROM documents
), lines AS (
  SELECT row, doc_id, no_id, id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM numbered
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), marked AS (
  SELECT *, length(key) >= 10
            AND (no_id, id) > min((no_id, id)) OVER (PARTITION BY key) AS dropped
  FROM keyed
)
SELECT any_value(doc_id) AS doc_id, count(*) AS n_lines, count_if(dropped)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY row
"""

"""Reference SQL for the reports, written for DuckDB over the same tables
registered as views under their names.

These state what several reports return in plain SQL, independently of the
Spark code, and the tests compare the two.  The statement pattern is the
N-Triples line grammar in RE2 syntax; literal values are compared only where
no escape decoding is involved.
"""

from __future__ import annotations

_LINE = (
    r"""'(?s)^\s*<([^<>]+)>\s*<([^<>]+)>\s*(<[^<>]+>|_:[^\s<"#]*[^\s<"#.]|"(?:[^"\\]|\\(?:[tbnrf"''\\]|"""
    r"""u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}))*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<>]+>)?)\s*"""
    r"""(?:<[^<>]+>|_:[^\s<"#]*[^\s<"#.])?\s*\.?\s*(?:#.*)?$'"""
)

# Distinct lines, their statement terms, and the dump's triples with the
# object's kind ('iri', 'literal' or 'blank'); literal values stay raw.
_TRIPLES = f"""
lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM nt_lines),
terms AS (
  SELECT file_name, line_no,
         regexp_extract(value, {_LINE}, 1) AS subject,
         regexp_extract(value, {_LINE}, 2) AS predicate,
         regexp_extract(value, {_LINE}, 3) AS token
  FROM lines),
t AS (
  SELECT file_name, line_no, subject, predicate, token,
         CASE WHEN token[1] = '<' THEN substr(token, 2, length(token) - 2) END AS uri,
         CASE WHEN token[1] = '<' THEN 'iri' WHEN token[1] = '"' THEN 'literal' ELSE 'blank' END AS kind,
         split_part(predicate, '/', -1) AS property
  FROM terms WHERE subject <> '')
"""

SPLIT_STATEMENTS_SQL = f"WITH {_TRIPLES} SELECT file_name, line_no, subject, predicate, token FROM t"

IN_DEGREES_SQL = f"WITH {_TRIPLES} SELECT uri AS id, count(*) AS in_degree FROM t WHERE uri IS NOT NULL GROUP BY uri"

OUT_DEGREES_SQL = f"WITH {_TRIPLES} SELECT subject AS id, count(uri) AS out_degree FROM t GROUP BY subject HAVING count(uri) > 0"

GRAPH_EDGES_SQL = f"WITH {_TRIPLES} SELECT subject AS src, uri AS dst, predicate AS entity FROM t WHERE uri IS NOT NULL"

NAMED_SUBJECTS_SQL = f"WITH {_TRIPLES} SELECT DISTINCT subject FROM t WHERE NOT starts_with(subject, '_:')"

SUBJECT_LOCAL_NAMES_SQL = f"WITH {_TRIPLES} SELECT DISTINCT subject, split_part(subject, '/', -1) AS local_name FROM t"

_TYPES = """
types AS (
  SELECT subject, min(CASE WHEN property = '22-rdf-syntax-ns#type' THEN uri END) AS type
  FROM t GROUP BY subject)
"""

SUBJECT_TYPES_SQL = f"WITH {_TRIPLES}, {_TYPES} SELECT subject, type FROM types"

TYPE_COUNTS_SQL = f"WITH {_TRIPLES}, {_TYPES} SELECT type, count(*) AS n_subjects FROM types GROUP BY type"

PROPERTY_KINDS_SQL = f"""WITH {_TRIPLES}
SELECT subject, property, bool_or(kind = 'literal') AS has_literal FROM t GROUP BY subject, property"""

EXTRACT_SCHEMA_SQL = f"""WITH {_TRIPLES}, {_TYPES},
kinds AS (SELECT subject, property, bool_or(kind = 'literal') AS has_literal FROM t GROUP BY subject, property)
SELECT types.type, kinds.property, bool_or(kinds.has_literal) AS has_literal
FROM kinds JOIN types USING (subject) GROUP BY types.type, kinds.property"""

TYPE_LINKS_SQL = f"""WITH {_TRIPLES}, {_TYPES}
SELECT s.type AS source_type, t.predicate, o.type AS target_type, count(*) AS n_edges
FROM t JOIN types s ON s.subject = t.subject LEFT JOIN types o ON o.subject = t.uri
WHERE t.uri IS NOT NULL GROUP BY ALL"""

PREDICATE_USAGE_SQL = f"""WITH {_TRIPLES}
SELECT predicate, count(*) AS n_triples, count(DISTINCT subject) AS n_subjects,
       count(*) FILTER (WHERE kind = 'iri') AS n_iri, count(*) FILTER (WHERE kind = 'literal') AS n_literal,
       count(*) FILTER (WHERE kind = 'blank') AS n_blank
FROM t GROUP BY predicate"""

LARGEST_SUBJECTS_SQL = f"""WITH {_TRIPLES},
sizes AS (SELECT subject, count(*) AS n_statements FROM t GROUP BY subject)
SELECT CAST(row_number() OVER (ORDER BY n_statements DESC, subject) AS INTEGER) AS rank, subject, n_statements
FROM sizes ORDER BY n_statements DESC, subject LIMIT 20"""

MOST_REFERENCED_RESOURCES_SQL = f"""WITH {_TRIPLES},
deg AS (SELECT uri AS id, count(*) AS in_degree FROM t WHERE uri IS NOT NULL GROUP BY uri)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS rank, id, in_degree
FROM deg ORDER BY in_degree DESC, id LIMIT 100"""

ENTRY_MOST_REFERENCED_SQL = MOST_REFERENCED_RESOURCES_SQL.replace("LIMIT 100", "LIMIT 10")

DANGLING_EDGES_SQL = f"""WITH {_TRIPLES}
SELECT uri AS id, count(*) AS n_edges, count(DISTINCT predicate) AS n_predicates
FROM t WHERE uri IS NOT NULL AND uri NOT IN (SELECT subject FROM t) GROUP BY uri"""

LOCAL_NAME_COLLISIONS_SQL = f"""WITH {_TRIPLES},
pairs AS (SELECT DISTINCT property, predicate FROM t)
SELECT property, CAST(count(*) AS INTEGER) AS n_predicates, list_sort(list(predicate)) AS predicates
FROM pairs GROUP BY property HAVING count(*) >= 2"""

SHARED_LOCAL_NAMES_SQL = f"""WITH {_TRIPLES},
s AS (SELECT DISTINCT subject, split_part(subject, '/', -1) AS local_name FROM t)
SELECT local_name, CAST(count(*) AS INTEGER) AS n_subjects, list_sort(list(subject)) AS subjects
FROM s GROUP BY local_name HAVING count(*) >= 2"""

VALIDATE_NTRIPLES_FILES_SQL = f"""WITH
per_line AS (
  SELECT file_name, line_no, any_value(value) AS value, min(arrived_at) AS a0, max(arrived_at) AS a1
  FROM nt_lines GROUP BY file_name, line_no),
s AS (
  SELECT *, CASE WHEN regexp_extract(value, {_LINE}, 1) <> '' THEN 'parsed'
                 WHEN regexp_matches(value, '(?s)^\\s*($|#|_:)') THEN 'ignored' ELSE 'bad' END AS status
  FROM per_line)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE status = 'parsed') AS n_parsed,
       count(*) FILTER (WHERE status = 'ignored') AS n_ignored, count(*) FILTER (WHERE status = 'bad') AS n_bad,
       min(a0) AS first_arrival, max(a1) AS last_arrival
FROM s GROUP BY file_name"""

QUARANTINE_BAD_LINES_SQL = f"""WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM nt_lines)
SELECT file_name, line_no, value FROM lines
WHERE regexp_extract(value, {_LINE}, 1) = '' AND NOT regexp_matches(value, '(?s)^\\s*($|#|_:)')"""

# --- external dump ---------------------------------------------------------

_EXTERNAL = """
x AS (
  SELECT item AS subject, property AS predicate,
         CASE WHEN starts_with(value, 'http') THEN value END AS uri,
         CASE WHEN starts_with(value, 'http') THEN NULL ELSE value END AS value,
         CASE WHEN starts_with(value, 'http') THEN NULL ELSE 'http://www.w3.org/2001/XMLSchema#string' END AS datatype,
         CAST(NULL AS VARCHAR) AS lang
  FROM ext_triples WHERE item IS NOT NULL AND property IS NOT NULL)
"""

CLASSIFY_VALUES_SQL = f"WITH {_EXTERNAL} SELECT * FROM x"

LITERAL_TRIPLES_SQL = f"WITH {_EXTERNAL} SELECT subject, predicate, value, datatype, lang FROM x WHERE datatype IS NOT NULL"

_MATCHES = """
m AS (
  SELECT DISTINCT x.subject AS external_subject, s.subject
  FROM x JOIN (SELECT DISTINCT subject FROM t) s ON x.value = split_part(s.subject, '/', -1)
  WHERE x.datatype IS NOT NULL AND x.value IS NOT NULL)
"""

MATCH_ENTITIES_SQL = f"WITH {_TRIPLES}, {_EXTERNAL}, {_MATCHES} SELECT external_subject, subject FROM m"

ENRICH_BY_IDENTIFIER_SQL = f"""WITH {_TRIPLES}, {_EXTERNAL}, {_MATCHES}
SELECT m.subject, x.predicate, x.uri, x.value, x.datatype, x.lang FROM x JOIN m ON x.subject = m.external_subject"""

ENRICHED_PROPERTY_COUNTS_SQL = f"""WITH {_TRIPLES}, {_EXTERNAL}, {_MATCHES},
n AS (SELECT m.subject, x.predicate, x.uri FROM x JOIN m ON x.subject = m.external_subject)
SELECT predicate, count(*) AS n_triples, count(DISTINCT subject) AS n_subjects, count(uri) AS n_iri
FROM n GROUP BY predicate"""

AMBIGUOUS_MATCHES_SQL = f"""WITH {_TRIPLES}, {_EXTERNAL}, {_MATCHES},
c AS (SELECT external_subject, subject,
             count(*) OVER (PARTITION BY external_subject) AS n_subjects,
             count(*) OVER (PARTITION BY subject) AS n_items FROM m)
SELECT * FROM c WHERE n_subjects > 1 OR n_items > 1"""

ENRICHMENT_COVERAGE_SQL = f"""WITH {_TRIPLES}, {_EXTERNAL}, {_MATCHES},
ns AS (SELECT DISTINCT subject, substr(subject, 1, length(subject) - length(split_part(subject, '/', -1))) AS namespace FROM t),
n AS (SELECT m.subject FROM x JOIN m ON x.subject = m.external_subject)
SELECT namespace, count(*) AS n_subjects,
       count(*) FILTER (WHERE subject IN (SELECT subject FROM m)) AS n_matched,
       (SELECT count(DISTINCT external_subject) FROM m JOIN ns ns2 USING (subject) WHERE ns2.namespace = ns.namespace) AS n_items,
       (SELECT count(*) FROM n JOIN ns ns3 USING (subject) WHERE ns3.namespace = ns.namespace) AS n_new_triples
FROM ns GROUP BY namespace"""

UNMATCHED_IDENTIFIERS_SQL = f"""WITH {_TRIPLES},
names AS (SELECT DISTINCT split_part(subject, '/', -1) AS local_name FROM t),
folded AS (SELECT DISTINCT lower(local_name) AS folded FROM names),
ids AS (
  SELECT DISTINCT item, value FROM ext_triples
  WHERE property = 'http://ext.example.org/prop/P1' AND item IS NOT NULL AND value IS NOT NULL
    AND NOT starts_with(value, 'http'))
SELECT ids.item, ids.value, folded.folded IS NOT NULL AS near_match
FROM ids LEFT JOIN folded ON folded.folded = lower(regexp_replace(ids.value, '^\\s+|\\s+$', '', 'g'))
WHERE ids.value NOT IN (SELECT local_name FROM names)"""

# Per vertex of the enriched graph: its statements, its IRI-valued
# statements (out-degree) and the edges that point at it.
BUILD_GRAPH_SQL = f"""WITH {_TRIPLES}, {_EXTERNAL}, {_MATCHES},
a AS (
  SELECT subject, uri FROM t
  UNION ALL
  SELECT m.subject, x.uri FROM x JOIN m ON x.subject = m.external_subject),
v AS (SELECT subject AS id, count(*) AS n_statements, count(uri) AS out_degree FROM a GROUP BY subject),
i AS (SELECT uri AS id, count(*) AS in_degree FROM a WHERE uri IS NOT NULL GROUP BY uri)
SELECT v.id, v.n_statements, v.out_degree, coalesce(i.in_degree, 0) AS in_degree
FROM v LEFT JOIN i USING (id)"""

# Per vertex document: distinct property keys and objects over all keys.
EXPORT_VERTEX_DOCUMENTS_SQL = f"""WITH {_TRIPLES}
SELECT subject AS id, CAST(count(DISTINCT property) AS INTEGER) AS n_properties, count(*) AS n_values
FROM t GROUP BY subject"""

STORE_GRAPH_SQL = f"""WITH {_TRIPLES}
SELECT 'vertices' AS table_name, count(DISTINCT subject) AS row_count FROM t
UNION ALL
SELECT 'edges' AS table_name, count(*) AS row_count FROM t WHERE uri IS NOT NULL"""

# --- member graph ----------------------------------------------------------

MEMBER_IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM member_links GROUP BY dst"

COUNT_EDGES_SQL = "SELECT count(*) AS edge_count FROM member_links WHERE relationship = 'follow'"

MEMBER_PAGERANK_SQL = """WITH
v AS (SELECT id FROM members),
e AS (SELECT src, dst FROM member_links WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM e),
r0 AS (SELECT id, 0.01 AS rank FROM v),
r1 AS (SELECT v.id, 0.01 + 0.99 * coalesce(sum(r0.rank * w.weight), 0) AS rank
       FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r0 ON r0.id = w.src GROUP BY v.id),
r2 AS (SELECT v.id, 0.01 + 0.99 * coalesce(sum(r1.rank * w.weight), 0) AS rank
       FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r1 ON r1.id = w.src GROUP BY v.id)
SELECT id, rank AS pagerank FROM r2"""

PAGERANK_SQL = f"""WITH {_TRIPLES},
v AS (SELECT DISTINCT subject AS id FROM t),
e AS (SELECT subject AS src, uri AS dst FROM t WHERE uri IN (SELECT id FROM v)),
w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM e),
r0 AS (SELECT id, 0.01 AS rank FROM v),
r1 AS (SELECT v.id, 0.01 + 0.99 * coalesce(sum(r0.rank * w.weight), 0) AS rank
       FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r0 ON r0.id = w.src GROUP BY v.id),
r2 AS (SELECT v.id, 0.01 + 0.99 * coalesce(sum(r1.rank * w.weight), 0) AS rank
       FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r1 ON r1.id = w.src GROUP BY v.id)
SELECT id, rank AS pagerank FROM r2"""

# After enrichment, where targets without statements are vertices too.
ENRICHED_PAGERANK_SQL = f"""WITH {_TRIPLES}, {_EXTERNAL}, {_MATCHES},
a AS (
  SELECT subject, uri FROM t
  UNION ALL
  SELECT m.subject, x.uri FROM x JOIN m ON x.subject = m.external_subject),
v AS (SELECT subject AS id FROM a UNION SELECT uri FROM a WHERE uri IS NOT NULL),
w AS (SELECT subject AS src, uri AS dst, 1.0 / count(*) OVER (PARTITION BY subject) AS weight FROM a WHERE uri IS NOT NULL),
r1 AS (SELECT v.id, 0.01 + 0.99 * coalesce(sum(0.01 * w.weight), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id GROUP BY v.id)
SELECT v.id, 0.01 + 0.99 * coalesce(sum(r1.rank * w.weight), 0) AS pagerank
FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r1 ON r1.id = w.src GROUP BY v.id"""

PAGERANK_EDGE_WEIGHTS_SQL = f"""WITH {_TRIPLES},
v AS (SELECT DISTINCT subject AS id FROM t),
e AS (SELECT subject AS src, uri AS dst, predicate AS entity FROM t WHERE uri IN (SELECT id FROM v))
SELECT src, dst, entity, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM e"""

MEMBER_GRAPH_REPORT_SQL = MEMBER_PAGERANK_SQL.replace(
    "SELECT id, rank AS pagerank FROM r2",
    """, ins AS (SELECT dst AS id, count(*) AS in_degree FROM member_links GROUP BY dst)
SELECT members.id, members.name, members.age, coalesce(ins.in_degree, 0) AS in_degree, r2.rank AS pagerank
FROM members JOIN r2 USING (id) LEFT JOIN ins USING (id)""",
)

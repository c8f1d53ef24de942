"""Parsing N-Triples lines: hand-traced cases, decoding, quarantine and round trips."""

from pyspark.sql import functions as F

from triplegraph.functions.terms import local_name
from triplegraph.model import NT_LINES_SCHEMA
from triplegraph.sources import ntriples

S, P = "<http://e/s>", "<http://e/p>"
XSD = "http://www.w3.org/2001/XMLSchema#string"
LANG = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"

CASES = [
    (f"{S} {P} <http://e/o> .", ("http://e/o", None, None, None)),
    (f'{S} {P} "Ana" .', (None, "Ana", XSD, None)),
    (f'{S} {P} "hola"@es .', (None, "hola", LANG, "es")),
    (f'{S} {P} "5"^^<http://e/int> .', (None, "5", "http://e/int", None)),
    (f'{S} {P} "a > b" .', (None, "a > b", XSD, None)),
    (f'{S} {P} "x <b>y</b>" .', (None, "x <b>y</b>", XSD, None)),
    (f'{S} {P} "caf\\U000000E9 \\"q\\"" .', (None, 'café "q"', XSD, None)),
    (f'{S} {P} "" .', (None, "", XSD, None)),
    (f"{S} {P} _:b1 .", (None, None, None, None)),
    (f"{S} {P} <http://e/o>", ("http://e/o", None, None, None)),
    (f"{S} {P} <http://e/o> <http://e/g> .", ("http://e/o", None, None, None)),
    (f"{S}{P}<http://e/o>.", ("http://e/o", None, None, None)),
    (f'\t{S}\t{P}  "v"@en-GB . # note', (None, "v", LANG, "en-GB")),
    (f'{S} {P} "5"^^<http://e/a"b> .', (None, "5", 'http://e/a"b', None)),
    (f'{S} {P} "a\\"^^<b>" .', (None, 'a"^^<b>', XSD, None)),
    (f'{S} {P} "\\U0010FFFF" .', (None, "\U0010ffff", XSD, None)),
    (f'{S} {P} "\\ud83d\\ude00\\t\\\\n\\u00e9" .', (None, "\U0001F600\t\\né", XSD, None)),
]
IGNORED = ['_:b1 <http://e/p> "v" .', "# note", "", "   \t"]
BAD = [f"{S} {P} .", f'{S} {P} "open .', f'{S} {P} "x"@ .', f"{S} <> <http://e/o> .", "<http://e/s> ."]
# Escapes that name no character: half a surrogate pair, or beyond the last code point.
BAD += [f'{S} {P} "a{escape}b" .' for escape in ("\\uD800", "\\uDC00x", "\\UFFFFFFFF", "\\U00110000", "\\U0000D800")]

# Line and paragraph separators beyond a line feed are no white space in this format.
ENDINGS = ("\u0085", "\u2028", "\u2029")
BAD += [f"{S} {P} {term}{end}" for end in ENDINGS for term in ("<http://e/o>", '"v"@en', "<http://e/o> .", "_:b1 .")]
CASES += [(f"{S} {P} <http://e/o> . # note{end}", ("http://e/o", None, None, None)) for end in ENDINGS]
IGNORED += [f"# note{end}" for end in ENDINGS]


def _lines(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_statement_lines_parse_as_traced(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    got = {r.line_no: (r.uri, r.value, r.datatype, r.lang) for r in ntriples.read_ntriples(lines).collect()}
    assert got == {i + 1: c[1] for i, c in enumerate(CASES)}


def test_every_line_is_parsed_ignored_or_bad(spark):
    values = [c[0] for c in CASES] + IGNORED + BAD
    status = {r.line_no: r.status for r in ntriples.line_status(_lines(spark, values)).collect()}
    expected = ["parsed"] * len(CASES) + ["ignored"] * len(IGNORED) + ["bad"] * len(BAD)
    assert [status[i + 1] for i in range(len(values))] == expected
    bad = ntriples.quarantine_bad_lines(_lines(spark, values)).orderBy("line_no").collect()
    assert [r.value for r in bad] == BAD


def test_copies_of_a_line_count_once(spark):
    rows = [("f", 1, f"{S} {P} <http://e/o> ."), ("f", 1, f"{S} {P} <http://e/o> ."), ("f", 2, f"{S} {P} <http://e/o> .")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    assert ntriples.read_ntriples(lines).count() == 2


def test_raw_token_keeps_quotes_and_suffix(spark):
    lines = _lines(spark, [f'{S} {P} "a\\"b"@en . # c'])
    assert ntriples.split_statements(lines).first().token == '"a\\"b"@en'


def test_local_names(spark):
    df = spark.createDataFrame(
        [("http://e/a/X1",), ("http://e/a/",), ("urn:a:b",), ("http://www.w3.org/1999/02/22-rdf-syntax-ns#type",)], "s string"
    )
    assert [r[0] for r in df.select(local_name(F.col("s"))).collect()] == ["X1", "", "urn:a:b", "22-rdf-syntax-ns#type"]


def test_one_text_file_is_read_by_many_tasks(spark, tmp_path):
    path = tmp_path / "dump.nt"
    path.write_text(f"{S} {P} <http://e/o> .\n" * 20_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = ntriples.triples(ntriples.read_lines_text(spark, str(path)))
        assert found.rdd.getNumPartitions() > 4 and found.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_stored_lines_give_the_same_statements_and_bad_lines(spark):
    # Lines made up for the test, some of them damaged on purpose.
    values = [
        '<http://e.org/s> <http://e.org/p> "a\\u0000\\n\\"b\\""@en .',
        "<http://e.org/s> <http://e.org/p> <http://e.org/o> .",
        "<http://e.org/s> <http://e.org/p> _:b .",
        "\x00<http://e.org/s>\x00<http://e.org/p>\x00<http://e.org/o>",
        "\x00<http://e.org/s> <http://e.org/p> <http://e.org/o> .",
        "no statement", "# comment", "", "_:b <http://e.org/p> <http://e.org/o> .",
    ]
    lines = spark.createDataFrame([("a.nt", n, v, None) for n, v in enumerate(values)], NT_LINES_SCHEMA)
    stored = ntriples.matched_lines(lines).persist()
    triples, bad = ntriples.matched_triples(stored), ntriples.unmatched_lines(stored)
    assert sorted(triples.collect(), key=str) == sorted(ntriples.read_ntriples(lines).collect(), key=str)
    assert sorted(bad.collect()) == sorted(ntriples.quarantine_bad_lines(lines).collect())
    assert (triples.count(), bad.count()) == (3, 3)
    stored.unpersist()

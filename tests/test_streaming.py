"""Streaming jobs over small landed files."""

import os

from triplegraph.model import NT_LINES_SCHEMA
from triplegraph.session import work_path
from triplegraph.streaming import ingest

ALICE, BOB = "http://example.org/alice", "http://example.org/bob"
KNOWS = f"<{ALICE}> <http://example.org/knows> <{BOB}> ."


def _land(spark, folder, numbers):
    """One file for each line number, all with the same statement."""
    rows = [("a.nt", n, KNOWS, None) for n in numbers]
    spark.createDataFrame(rows, NT_LINES_SCHEMA).repartition(len(rows), "line_no").write.option(
        "maxRecordsPerFile", 1
    ).mode("append").parquet(folder)


def _batches(path):
    return sorted(name for name in os.listdir(path.removeprefix("file:")) if name.startswith("batch="))


def test_small_files_are_counted_in_one_batch_and_once_after_a_restart(spark):
    source, table, checkpoint = (work_path(spark, n) for n in ("landing", "in-degrees", "checkpoint"))
    for numbers in (range(5), range(3, 9)):
        _land(spark, source, numbers)
        ingest.start_in_degree_counts(spark, source, table, checkpoint).awaitTermination()
    assert _batches(table) == ["batch=0", "batch=1"]
    assert [tuple(r) for r in ingest.current_in_degrees(spark, table).collect()] == [(BOB, 9)]


def test_a_batch_reads_no_more_bytes_than_allowed(spark):
    source, table, checkpoint = (work_path(spark, n) for n in ("landing", "in-degrees", "checkpoint"))
    _land(spark, source, range(3))
    ingest.start_in_degree_counts(spark, source, table, checkpoint, max_bytes_per_trigger=1).awaitTermination()
    files = [name for name in os.listdir(source.removeprefix("file:")) if name.endswith(".parquet")]
    assert len(_batches(table)) == len(files) >= 3
    assert [tuple(r) for r in ingest.current_in_degrees(spark, table).collect()] == [(BOB, 3)]


def test_lines_of_many_small_files_are_ingested_in_one_batch(spark):
    source, table, quarantine, checkpoint = (work_path(spark, n) for n in ("landing", "triples", "quarantine", "checkpoint"))
    _land(spark, source, range(5))
    spark.createDataFrame([("a.nt", 9, "no statement", None)], NT_LINES_SCHEMA).write.mode("append").parquet(source)
    ingest.start_ntriples_ingest(spark, source, table, quarantine, checkpoint).awaitTermination()
    assert _batches(table) == _batches(quarantine) == ["batch=0"]
    found = ingest.read_table(spark, table, ingest.POSITIONED_DDL).select("line_no", "uri").collect()
    assert sorted(map(tuple, found)) == [(n, BOB) for n in range(5)]
    assert [r.line_no for r in spark.read.parquet(quarantine).collect()] == [9]


def test_small_uploads_are_ingested_in_one_batch(spark):
    source, table, quarantine, checkpoint = (work_path(spark, n) for n in ("uploads", "triples", "quarantine", "checkpoint"))
    folder = source.removeprefix("file:")
    os.makedirs(folder)
    for n in range(4):
        with open(f"{folder}/{n}.rdf", "w") as out:
            out.write(
                '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:e="http://example.org/">'
                f'<rdf:Description rdf:about="{ALICE}"><e:age>{n // 2}</e:age></rdf:Description></rdf:RDF>'
            )
    ingest.start_rdfxml_ingest(spark, source, table, quarantine, checkpoint).awaitTermination()
    assert _batches(table) == ["batch=0"]
    assert sorted(r.value for r in ingest.read_table(spark, table, ingest.TRIPLES_DDL).collect()) == ["0", "1"]


def test_facts_of_a_subject_are_added_once(spark):
    source, table, checkpoint = (work_path(spark, n) for n in ("landing", "enriched", "checkpoint"))
    is_a = "http://example.org/is"
    external = spark.createDataFrame(
        [("http://x.org/1", is_a, None, "alice", "text", None), ("http://x.org/1", is_a, "http://x.org/2", None, None, None)],
        ingest.TRIPLES_DDL,
    )
    for numbers in (range(4), range(4, 6)):
        _land(spark, source, numbers)
        ingest.start_identifier_enrichment(spark, source, external, table, checkpoint).awaitTermination()
    assert _batches(table) == ["batch=0", "batch=1"]
    found = ingest.read_table(spark, table, ingest.TRIPLES_DDL).collect()
    assert {(r.subject, r.uri, r.value) for r in found} == {(ALICE, None, "alice"), (ALICE, "http://x.org/2", None)}
    assert len(found) == 2

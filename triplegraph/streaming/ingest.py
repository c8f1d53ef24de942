"""Structured Streaming jobs over arriving N-Triples lines and RDF/XML uploads.

Every job reads a file stream with a fixed schema, keeps its progress and
state in a checkpoint folder, and writes each micro-batch into its own
``batch=<id>`` folder of the output table with overwrite, so a batch replayed
after a restart replaces its own output instead of adding to it.

Repeated lines are removed by ``(file_name, line_no)``.  The keys seen stay in
the state without a time limit: a file may land days after the others, and no
line of it may be lost.  The state lies in RocksDB, on disk.

Every micro-batch opens and commits all state partitions, so batches are bounded
by the bytes they read, not by files: many small files make one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplegraph.model import DOCUMENTS_SCHEMA, NT_LINES_SCHEMA, TRIPLE_COLUMNS
from triplegraph.operators.enrich import literal_triples
from triplegraph.functions.terms import local_name
from triplegraph.session import written
from triplegraph.sources import ntriples, rdfxml

# Bytes of files that one micro-batch reads (at least one file, however large).
DEFAULT_BATCH_BYTES = 512 * 1024 * 1024


def line_stream(spark: SparkSession, source_dir: str, max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Dump lines arriving as Parquet files, oldest file first."""
    return (
        spark.readStream.schema(NT_LINES_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(source_dir)
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with later copies of the same (file_name, line_no) removed."""
    return lines.dropDuplicates(ntriples.LINE_KEY)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _start(frame: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ntriples_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES,
) -> StreamingQuery:
    """Parse arriving lines into a positioned triples table; bad lines go to a
    quarantine table with their position and text."""
    lines = distinct_lines(line_stream(spark, source_dir, max_bytes_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ntriples.matched_triples(batch).write.mode("overwrite").parquet(_batch_dir(table_path, batch_id))
        ntriples.unmatched_lines(batch).write.mode("overwrite").parquet(_batch_dir(quarantine_path, batch_id))
        batch.unpersist()

    return _start(ntriples.matched_lines(lines), write, checkpoint, available_now)


def start_in_degree_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES,
) -> StreamingQuery:
    """Keep in-degree counts per IRI target current as lines arrive.

    The counts are streaming state; every micro-batch writes the rows it
    changed, tagged with the batch id, and :func:`current_in_degrees` reads
    the newest row per id.
    """
    lines = distinct_lines(line_stream(spark, source_dir, max_bytes_per_trigger))
    edges = ntriples.read_ntriples(lines, copies=False).where(F.col("uri").isNotNull())
    counts = edges.groupBy(F.col("uri").alias("id")).agg(F.count("*").alias("in_degree"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            _batch_dir(table_path, batch_id)
        )

    return _start(counts, write, checkpoint, available_now, output_mode="update")


def current_in_degrees(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest count of every id in an in-degree change table."""
    changes = spark.read.schema("id string, in_degree bigint, batch bigint").parquet(table_path)
    return changes.groupBy("id").agg(F.max_by("in_degree", "batch").alias("in_degree"))


def start_identifier_enrichment(
    spark: SparkSession,
    source_dir: str,
    external: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES,
) -> StreamingQuery:
    """Emit external facts for subjects newly matched against a static dump.

    Arriving subjects are matched to the dump's literal identifiers by local
    name; the matched pairs are the streaming state, so each pair is emitted
    once whatever batches its subject's lines fall in.  Identifiers are made
    distinct once, not in every batch.
    """
    identifiers = written(
        literal_triples(external)
        .where(F.col("value").isNotNull())
        .select(F.col("subject").alias("external_subject"), F.col("value").alias("local_name"))
        .distinct(),
        "identifiers",
    )
    facts = external.withColumnRenamed("subject", "external_subject")
    lines = line_stream(spark, source_dir, max_bytes_per_trigger)
    subjects = ntriples.split_statements(lines, copies=False).select(
        "subject", local_name(F.col("subject")).alias("local_name")
    )
    pairs = subjects.join(identifiers, "local_name").select("external_subject", "subject").dropDuplicates()
    new = pairs.join(facts, "external_subject").select(*TRIPLE_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(table_path, batch_id))

    return _start(new, write, checkpoint, available_now)


def document_stream(spark: SparkSession, source_dir: str, max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Uploaded documents arriving as files, read whole, oldest first."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .load(source_dir)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def start_rdfxml_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES,
) -> StreamingQuery:
    """Add the triples of arriving RDF/XML documents to a duplicate-free table
    and quarantine documents that do not parse.

    The set of stored triples is streaming state: a triple already stored by
    an earlier batch is not written again.
    """
    parsed = rdfxml.parse_documents(document_stream(spark, source_dir, max_bytes_per_trigger))
    keyed = parsed.where(F.col("subject").isNotNull() | ~F.col("parsed")).select(
        F.when(~F.col("parsed"), F.col("path")).alias("bad_path"),
        F.when(~F.col("parsed"), F.col("error")).alias("error"),
        *TRIPLE_COLUMNS,
    )
    fresh = keyed.dropDuplicates(["bad_path", *TRIPLE_COLUMNS])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("bad_path").isNull()).select(*TRIPLE_COLUMNS).write.mode("overwrite").parquet(
            _batch_dir(table_path, batch_id)
        )
        batch.where(F.col("bad_path").isNotNull()).select(F.col("bad_path").alias("path"), "error").write.mode(
            "overwrite"
        ).parquet(_batch_dir(quarantine_path, batch_id))
        batch.unpersist()

    return _start(fresh, write, checkpoint, available_now)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by one of these jobs (all batches)."""
    return spark.read.schema(schema).parquet(path).drop("batch")


TRIPLES_DDL = "subject string, predicate string, uri string, value string, datatype string, lang string"
POSITIONED_DDL = "file_name string, line_no bigint, " + TRIPLES_DDL
DOCUMENTS_DDL = DOCUMENTS_SCHEMA.simpleString()

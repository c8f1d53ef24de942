"""N-Triples ingest: split lines into statements, type their objects, and
account for every line that does not parse.

Input is a table of lines ``(file_name, line_no, value, ...)``.  A line may have
been ingested more than once; rows sharing ``(file_name, line_no)`` are copies
of one line and count once.  Lines of text files have no ``line_no`` column:
each of them was read once, so all count.  Parsing is a projection of native regular
expressions, done before the de-duplicating shuffle so that the shuffle
carries only the parsed columns a caller asks for.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.functions.terms import (
    ANY_SUBJECT_PATTERN,
    IGNORABLE_PATTERN,
    STATEMENT_PATTERN,
    TERMS_REPLACEMENT,
    object_columns,
)
from triplegraph.model import NT_LINES_SCHEMA, OBJECT_COLUMNS, TRIPLE_COLUMNS

LINE_KEY = ["file_name", "line_no"]

# Lines that one task compares when copies are removed.
LINES_PER_TASK = 200_000


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of dump lines with its fixed schema."""
    return spark.read.schema(NT_LINES_SCHEMA).parquet(path)


def read_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """Read N-Triples text files as lines: file_name and value.

    Spark splits large files over many tasks, which know no line numbers.
    """
    return (
        spark.read.schema("value string")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            "value",
        )
    )


NUL = "\u0000"


def _statements(lines: DataFrame, pattern: str = STATEMENT_PATTERN) -> DataFrame:
    """``(file_name, line_no, subject, predicate, token)`` per statement line.

    One regular-expression pass per line: the replacement starts with NUL only
    when the line matched (no line that starts with NUL can match), and the
    terms follow NUL-separated.  The terms come out of a generator, so no
    filter on them can be pushed below it and evaluate the pattern again.
    """
    value = F.col("value")
    marked = F.split(F.regexp_replace(value, pattern, TERMS_REPLACEMENT), NUL, 4)
    split = _positioned(lines).select(*LINE_KEY, F.when(~value.startswith(NUL), marked).alias("parts"))
    parts = F.col("parts")
    matched = (F.size(parts) == 4) & (F.get(parts, 0) == "")
    terms = F.struct(*[F.get(parts, i + 1).alias(n) for i, n in enumerate(("subject", "predicate", "token"))])
    return split.select(*LINE_KEY, F.inline(F.when(matched, F.array(terms)).otherwise(F.array())))


def _has_copies(lines: DataFrame) -> bool:
    """Only lines with a position can be told to be copies."""
    return "line_no" in lines.columns


def _positioned(lines: DataFrame) -> DataFrame:
    return lines if _has_copies(lines) else lines.withColumn("line_no", F.lit(None).cast("bigint"))


def line_partitions(lines: DataFrame) -> int:
    """Partitions to deal lines to, so that a task's share doesn't grow with the dump."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))


def _one_per_line(df: DataFrame, lines: DataFrame, copies: bool = True) -> DataFrame:
    # Copies of a line are identical rows, so a distinct over the line key and
    # any columns derived from the line keeps exactly one row per line.  It
    # runs on parsed columns, after the caller's projection, so the shuffle
    # moves only what is used; filters on those columns go below it.  The
    # shuffle is partitioned by the line key alone (unique per line, so never
    # skewed), which also satisfies the distinct: rows are hashed on two
    # short columns, and no map-side table of whole rows is built to drop the
    # few copies early.
    return df.repartition(line_partitions(lines), *LINE_KEY).distinct() if copies and _has_copies(lines) else df


def split_statements(lines: DataFrame, copies: bool = True) -> DataFrame:
    """One row per statement line: file_name, line_no, subject, predicate and
    the object token exactly as written (brackets, quotes, escapes, suffix).

    ``copies=False`` keeps copies of a line, for callers whose result they
    can't change and for lines that were made distinct before."""
    return _one_per_line(_statements(lines), lines, copies)


def classify_objects(statements: DataFrame) -> DataFrame:
    """Type the object tokens of split statements into uri, value, datatype, lang."""
    keep = [c for c in statements.columns if c != "token"]
    return statements.select(*keep, *object_columns(F.col("token")))


def read_ntriples(
    lines: DataFrame, copies: bool = True, columns: Sequence[str] = tuple(TRIPLE_COLUMNS)
) -> DataFrame:
    """Typed triples with their source position, one per line that parses.

    ``columns`` narrows the triple columns kept; copies are removed after
    that projection, so a query that needs only IRIs (edges, degrees)
    shuffles only those."""
    typed = classify_objects(_statements(lines)).select(*LINE_KEY, *columns)
    return _one_per_line(typed, lines, copies)


def read_with_blank_nodes(lines: DataFrame, iri_prefix: str) -> DataFrame:
    """Typed triples with their source position, in which blank nodes have IRIs.

    Lines about blank nodes are read too.  A blank node's IRI is ``iri_prefix``, the
    name of its file, '#' and its label, as labels hold within one file.
    """

    def named(term: Column) -> Column:
        return F.concat(F.lit(iri_prefix), F.col("file_name"), F.lit("#"), F.substring(term, F.lit(3), F.length(term)))

    subject, token = F.col("subject"), F.col("token")
    statements = _statements(lines, ANY_SUBJECT_PATTERN)
    uri, *literal = object_columns(token)
    typed = statements.select(
        *LINE_KEY,
        F.when(subject.startswith("<"), F.substring(subject, F.lit(2), F.length(subject) - 2)).otherwise(named(subject)).alias("subject"),
        "predicate",
        F.when(token.startswith("_:"), named(token)).otherwise(uri).alias("uri"),
        *literal,
    )
    return _one_per_line(typed, lines)


def triples(lines: DataFrame, copies: bool = True, columns: Sequence[str] = tuple(TRIPLE_COLUMNS)) -> DataFrame:
    """The bag of triples of a dump, without source positions."""
    return read_ntriples(lines, copies, columns).select(*columns)


def _status(value: Column) -> Column:
    return (
        F.when(value.rlike(STATEMENT_PATTERN), F.lit("parsed"))
        .when(value.rlike(IGNORABLE_PATTERN), F.lit("ignored"))
        .otherwise(F.lit("bad"))
    )


def matched_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, matched, text)`` per line, for callers that store lines
    and then want both their statements and the bad ones.

    ``text`` holds the terms of a statement, or the whole line if it is none.  A line
    is matched once, and storing its text costs no more than storing the line.
    Copies of a line stay.
    """
    value, text = F.col("value"), F.col("text")
    replaced = _positioned(lines).select(
        *LINE_KEY, value.startswith(NUL).alias("nul"), F.regexp_replace(value, STATEMENT_PATTERN, TERMS_REPLACEMENT).alias("text")
    )
    return replaced.select(*LINE_KEY, (~F.col("nul") & text.startswith(NUL)).alias("matched"), "text")


def matched_triples(matched: DataFrame) -> DataFrame:
    """Typed triples with their source position, of stored :func:`matched_lines`."""
    parts = matched.where("matched").select(*LINE_KEY, F.split("text", NUL, 4).alias("parts"))
    terms = [F.get("parts", F.lit(i + 1)).alias(n) for i, n in enumerate(("subject", "predicate", "token"))]
    return classify_objects(parts.select(*LINE_KEY, *terms))


def unmatched_lines(matched: DataFrame) -> DataFrame:
    """Position and ``value`` of the bad lines among stored :func:`matched_lines`."""
    return matched.where(~F.col("matched") & ~F.col("text").rlike(IGNORABLE_PATTERN)).select(*LINE_KEY, F.col("text").alias("value"))


def line_status(lines: DataFrame) -> DataFrame:
    """Every distinct line with ``status``: 'parsed', 'ignored' or 'bad'."""
    statuses = _positioned(lines).select(*LINE_KEY, "value", _status(F.col("value")).alias("status"))
    return _one_per_line(statuses, lines)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither statements nor blank, comment or blank-subject lines.

    Lines are classified before copies are removed, so only bad lines reach
    the de-duplicating shuffle."""
    bad = _positioned(lines).select(*LINE_KEY, "value").where(_status(F.col("value")) == "bad")
    return _one_per_line(bad, lines)


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: lines read, parsed, ignored and bad, and the arrival window.

    One pass: copies collapse per line (keeping their arrival range), then a
    small per-file aggregate.
    """
    # Copies share their status; a numeric code keeps the per-line
    # aggregate a hash aggregate with fixed-width buffers.
    value = F.col("value")
    code = F.when(value.rlike(STATEMENT_PATTERN), 2).when(value.rlike(IGNORABLE_PATTERN), 1).otherwise(0)
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.max(code).alias("status"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return per_line.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("status") == 2).alias("n_parsed"),
        F.count_if(F.col("status") == 1).alias("n_ignored"),
        F.count_if(F.col("status") == 0).alias("n_bad"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


__all__ = [
    "LINE_KEY",
    "OBJECT_COLUMNS",
    "classify_objects",
    "line_partitions",
    "line_status",
    "matched_lines",
    "matched_triples",
    "quarantine_bad_lines",
    "read_lines_table",
    "read_lines_text",
    "read_ntriples",
    "read_with_blank_nodes",
    "split_statements",
    "triples",
    "unmatched_lines",
    "validate_files",
]

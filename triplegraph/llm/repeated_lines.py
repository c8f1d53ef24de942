"""Lines that repeat across documents, found with levelled sorted runs.

Two lines are equal when they match after stripping ASCII white space at both
ends and lower-casing A-Z.  An equal line of at least ``LEAST_CHARACTERS``
characters stays only in the document with the smallest id that holds it.

Documents arrive in batches, in order of id; a later crawl is just another batch:
``LineRuns.save`` notes where the runs lie and ``LineRuns.reopen`` goes on with them.
The digests of all lines seen so far lie in sorted runs, bucketed by digest.  A
batch is merged against the runs (anti-join), and what no run holds becomes a new
run.  When a level has ``FAN_OUT`` runs, they are merged into one of the next
level, so a batch meets few runs and old digests are rarely rewritten.

Defined cases: a null or empty text is one empty line; rows that repeat an id
count as one document, and so do rows without an id, which come last; an empty
table gives no rows.
"""

from __future__ import annotations

import uuid

import pandas as pd
from xxhash import xxh3_128_digest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table, stored
from triplegraph.session import work_path

LEAST_CHARACTERS = 10
BATCHES = 4
FAN_OUT = 2

_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """Digest by which a line equals others; None for short lines."""
    key = line.strip(_SPACE).lower()
    if len(key) < LEAST_CHARACTERS or len(key) < 4 * LEAST_CHARACTERS and len(key.decode("utf-8", "surrogatepass")) < LEAST_CHARACTERS:
        return None
    return xxh3_128_digest(key)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


_DOCUMENT = "struct<no_id: boolean, id: bigint>"


class LineRuns:
    """Sorted runs of the lines seen so far: digest and first document.

    ``folder`` is where they lie; runs that are to be saved need one that stays.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or work_path(spark, "line-runs")).rstrip("/")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.paths: dict[str, str] = {}

    def save(self, path: str) -> None:
        """Write a table of the present runs, from which ``reopen`` goes on."""
        runs = [(level, place, self.paths[name]) for level, names in enumerate(self.levels) for place, name in enumerate(names)]
        table = self.spark.createDataFrame(runs, "level int, place int, path string").withColumn("buckets", F.lit(self.buckets))
        table.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def reopen(cls, spark: SparkSession, path: str, folder: str) -> LineRuns:
        """The runs that ``save`` noted; new ones will lie in ``folder``."""
        runs = cls(spark, folder)
        for row in spark.read.parquet(path).orderBy("level", "place").collect():
            name = f"line_run_{uuid.uuid4().hex}"
            spark.sql(
                f"CREATE TABLE {name} (key BINARY, document {_DOCUMENT}) USING parquet "
                f"CLUSTERED BY (key) SORTED BY (key) INTO {row.buckets} BUCKETS LOCATION '{row.path}'"
            )
            runs.buckets = row.buckets
            runs.levels += [[] for _ in range(row.level + 1 - len(runs.levels))]
            runs.levels[row.level].append(name)
            runs.paths[name] = row.path
        return runs

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.paths[name] = f"{self.folder}/{name}"
        lines.write.bucketBy(self.buckets, "key").sortBy("key").option("path", self.paths[name]).saveAsTable(name)
        return name

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch (row, document, key); its lines that an earlier document holds.

        ``document`` must sort after those of all earlier batches.
        """
        self._compact()
        fresh = lines.groupBy("key").agg(F.min("document").alias("document"))
        for name in (name for level in self.levels for name in level):
            fresh = fresh.join(self.spark.table(name), "key", "left_anti")
        run = self._write(fresh)
        self.levels[0].append(run)
        return lines.join(self.spark.table(run), ["key", "document"], "left_anti")

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) < FAN_OUT:
                break
            merged = self.spark.table(runs[0])
            for name in runs[1:]:
                merged = merged.union(self.spark.table(name))
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(merged.repartition(self.buckets, "key")))
            self._forget(runs)
            self.levels[level] = []

    def _forget(self, runs: list[str]) -> None:
        for name in runs:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Remove the runs' names from the session's catalogue."""
        for level in self.levels:
            self._forget(level)


def _row_hash():
    """Tells rows apart by 128 bits, as 64 would collide in a large corpus."""
    return F.struct(F.xxhash64("doc_id", "text").alias("high"), F.xxhash64(F.lit(1), "doc_id", "text").alias("low"))


def repeated_lines(documents: DataFrame, batches: int = BATCHES, runs: LineRuns | None = None) -> DataFrame:
    """Per row (its hash) of ``documents`` (doc_id, text), the keys of lines to drop.

    With ``runs`` of earlier crawls, lines that those hold are repeats too, and the
    runs take in the new lines.  It is the caller who saves and closes them.
    """

    @F.pandas_udf("array<binary>")
    def keys(text: pd.Series) -> pd.Series:
        return pd.Series([list({k for line in _lines(t) if (k := line_key(line))}) for t in text], dtype=object)

    bounds = documents.stat.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = F.lit(0)
    for bound in bounds:
        batch = batch + (F.col("doc_id") > bound).cast("int")
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"))
    lines = stored(
        documents.select(
            _row_hash().alias("row"), document.alias("document"), F.coalesce(batch, F.lit(len(bounds))).alias("batch"), F.explode(keys("text")).alias("key")
        ),
        "document-lines",
    )
    known = runs or LineRuns(documents.sparkSession)
    try:
        repeats = [stored(known.add(lines.where(F.col("batch") == i).drop("batch")), "repeated-lines") for i in range(len(bounds) + 1)]
    finally:
        if runs is None:
            known.close()
    found = repeats[0]
    for more in repeats[1:]:
        found = found.unionByName(more)
    return found.groupBy("row").agg(F.collect_set("key").alias("dropped"))


def keep_first_lines(documents: DataFrame, batches: int = BATCHES, runs: LineRuns | None = None) -> DataFrame:
    """``documents`` (doc_id, text) without lines that an earlier document holds,
    or an earlier crawl whose ``runs`` are given.

    Columns: doc_id, n_lines (before), n_dropped, text (the kept lines).
    """

    @F.pandas_udf("n_lines long, n_dropped long, text string")
    def without(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, keys in zip(text, dropped):
            lines = _lines(whole)
            keys = set(keys) if keys is not None else ()
            kept = [line for line in lines if line_key(line) not in keys] if keys else lines
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])

    dropped = stored(repeated_lines(documents, batches, runs), "dropped-lines")
    return (
        documents.select("doc_id", "text", _row_hash().alias("row"))
        .join(dropped, "row", "left")
        .select("doc_id", without("text", "dropped").alias("kept"))
        .select("doc_id", "kept.*")
    )


def first_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, of dropped lines, and a digest of the rest."""
    kept = keep_first_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""Session settings the jobs are written for, and a per-run work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins from
# measured sizes, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Batches handed to Python (whole RDF/XML documents) are cut by bytes as
    # well as by rows, so a batch of large documents stays bounded.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (stored triples, matched pairs, running counts) grows
    # with the data; RocksDB keeps it on local disk instead of the heap and
    # checkpoints changes incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "16g", **conf: str
) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Shuffled bytes, compressed, that adaptive execution may put together for one task.
_SHARE_BYTES = 4 * 1024 * 1024

# Bytes that a table of IRIs takes in memory for each byte of its files.
_EXPANSION = 20


def deal_finely(spark: SparkSession, shares: int) -> None:
    """Let the session read files and shuffle rows in at least ``shares`` parts.

    For jobs whose input is larger than the session's number of partitions was
    chosen for: a task's memory then doesn't grow with the input.  Adaptive
    execution puts small parts together again.  Tables are judged by their size in
    memory, not by that of their compressed files, so a join doesn't copy a large
    one to every task, and the rows of a hub are split over tasks from the size of a
    share on.  The numbers are only raised, and stay for what is read and computed
    later; streams keep theirs.
    """
    default = spark.conf.get("spark.sql.shuffle.partitions")
    for key in ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.files.minPartitionNum"):
        if int(spark.conf.get(key, None) or default) < shares:
            spark.conf.set(key, shares)
            spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", _SHARE_BYTES)
            spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", _SHARE_BYTES)
            spark.conf.set("spark.sql.sources.fileCompressionFactor", _EXPANSION)


_HASH_LISTS = "spark.sql.execution.useObjectHashAggregateExec"


@contextmanager
def lists_from_sorted_rows(spark: SparkSession) -> Iterator[None]:
    """Collect lists from sorted rows in what the block runs.

    By default Spark collects lists in hash tables and, with more than a few groups,
    sorts the rows of a task anew for each aggregation that follows.  Every one of
    these sorts holds the task's rows.  Sorted rows serve all aggregations whose keys
    they begin with, so a task holds them once.
    """
    before = spark.conf.get(_HASH_LISTS)
    spark.conf.set(_HASH_LISTS, "false")
    try:
        yield
    finally:
        spark.conf.set(_HASH_LISTS, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  When neither is set, a local session gets a temporary
    folder; on a cluster that is an error, as executors couldn't share it.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="triplegraph-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint root for one run's output."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if (made := _temporary.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what the block writes to fresh work paths when it ends.

    For steps whose result is written inside the block, to a path made before
    it.  Frames of the block can't be read afterwards.  Blocks may be nested;
    other threads keep their tables.
    """
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            remove_table(spark, path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a table that this run has written, on any file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def written(frame: DataFrame, name: str) -> DataFrame:
    """A frame written to the shared folder and read back, so that several
    branches of a plan read a table instead of computing it again."""
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplegraph.session import work_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Cuts the lineage with a copy that outlives any executor, and gives the
    planner the real size, so it broadcasts the table only when it is small.
    """
    path = work_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text in UTF-8: runs of anything but ASCII white space.

    ``lower`` turns A-Z into a-z and leaves other letters alone.
    """
    encoded = (text or "").encode("utf-8", "surrogatepass")
    return (encoded.lower() if lower else encoded).split()

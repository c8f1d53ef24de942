"""Removing copied dump lines deals them to more tasks as the dump grows."""

import pytest
from pyspark.sql import functions as F

from triplegraph.model import NT_LINES_SCHEMA
from triplegraph.plans import reports
from triplegraph.session import work_path
from triplegraph.sources import ntriples

N_LINES = 300


@pytest.fixture(scope="module", autouse=True)
def settings(spark):
    """Small shares raise the session's numbers of parts; other tests keep theirs."""
    keys = [
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.files.minPartitionNum",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.sources.fileCompressionFactor",
    ]
    before = {key: spark.conf.get(key, None) for key in keys}
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="module")
def tables(spark):
    """A dump of 300 lines, each of them twice."""
    folder = work_path(spark, "tables")
    rows = [("a.nt", n, f"<http://e.org/s{n}> <http://e.org/p> <http://e.org/o> .", None) for n in range(N_LINES)]
    spark.createDataFrame(rows + rows, NT_LINES_SCHEMA).write.parquet(f"{folder}/nt_lines.parquet")
    return folder


def test_lines_are_dealt_by_their_number(spark, tables, monkeypatch):
    monkeypatch.setattr(ntriples, "LINES_PER_TASK", 10)
    lines = ntriples.read_lines_table(spark, f"{tables}/nt_lines.parquet")
    assert ntriples.line_partitions(lines) == 2 * N_LINES / 10
    shares = ntriples.read_ntriples(lines).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == N_LINES
    assert max(r["count"] for r in shares) < 20


@pytest.mark.parametrize("report", [
    reports.duplicate_statements,
    reports.out_degrees,
    reports.predicate_usage,
    reports.split_statements,
    reports.largest_subjects,
    reports.approx_top_referenced,
    reports.graph_edges,
])
def test_reports_deal_lines_to_tasks_of_bounded_size(spark, tables, monkeypatch, capsys, report):
    monkeypatch.setattr(ntriples, "LINES_PER_TASK", 10)
    report(spark, tables).explain()
    assert "file_name#" in (plan := capsys.readouterr().out)
    assert ", 60), REPARTITION_BY_NUM" in plan

"""What is made from a dump is dealt to more tasks as the dump grows."""

import pytest

from triplegraph.model import NT_LINES_SCHEMA
from triplegraph.plans import reports
from triplegraph.session import deal_finely, work_path, written
from triplegraph.sources import ntriples

SHUFFLES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
READS = "spark.sql.files.minPartitionNum"
SKEW = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


@pytest.fixture(autouse=True)
def settings(spark):
    """The session's settings are as before after each test."""
    keys = (SHUFFLES, READS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SKEW, "spark.sql.sources.fileCompressionFactor")
    before = {key: spark.conf.get(key, None) for key in keys}
    for key in keys:
        spark.conf.unset(key)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_numbers_of_parts_are_only_raised(spark):
    deal_finely(spark, 2)
    assert (spark.conf.get(SHUFFLES, None), spark.conf.get(READS, None)) == (None, None)
    for shares in (90, 20):
        deal_finely(spark, shares)
        assert (spark.conf.get(SHUFFLES), spark.conf.get(READS)) == ("90", "90")


def test_large_tables_are_not_copied_to_every_task_and_hubs_are_split(spark, capsys):
    ids = written(spark.range(400_000).selectExpr("concat('http://example.org/resources/', id) AS id"), "ids")
    deal_finely(spark, 90)
    assert spark.conf.get(SKEW) == spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    ids.join(spark.read.schema("id string").parquet(*ids.inputFiles()), "id").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.parametrize("report", [
    reports.predicate_usage,
    reports.type_links,
    reports.duplicate_statements,
    reports.largest_subjects,
    reports.out_degrees,
])
def test_rows_of_a_dump_are_shuffled_in_parts_of_bounded_size(spark, monkeypatch, capsys, report):
    folder = work_path(spark, "tables")
    rows = [("a.nt", n, f"<http://e.org/s{n}> <http://e.org/p> <http://e.org/o> .", None) for n in range(600)]
    spark.createDataFrame(rows, NT_LINES_SCHEMA).write.parquet(f"{folder}/nt_lines.parquet")
    monkeypatch.setattr(ntriples, "LINES_PER_TASK", 10)
    report(spark, folder).explain()
    assert ", 60), ENSURE_REQUIREMENTS" in capsys.readouterr().out

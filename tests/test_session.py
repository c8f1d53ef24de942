"""Intermediate tables are removed when their step has written its result."""

import os
import threading

import pytest

from triplegraph.operators.components import connected_components
from triplegraph.session import checkpoint_root, temporary_tables, work_path, written


def _tables(spark):
    return set(os.listdir(checkpoint_root(spark).removeprefix("file:")))


def test_tables_of_a_step_go_and_others_stay(spark):
    before = _tables(spark)
    kept = written(spark.range(3), "kept")
    path = work_path(spark, "result")
    elsewhere = []
    with temporary_tables(spark):
        first = written(spark.range(5), "first")
        with temporary_tables(spark):
            written(first, "second")
        thread = threading.Thread(target=lambda: elsewhere.append(written(spark.range(7), "elsewhere")))
        thread.start()
        thread.join()
        first.write.parquet(path)
    assert {name.rsplit("-", 1)[0] for name in _tables(spark) - before} == {"kept", "result", "elsewhere"}
    assert (kept.count(), spark.read.parquet(path).count(), elsewhere[0].count()) == (3, 5, 7)


def test_tables_go_when_a_step_fails(spark):
    before = _tables(spark)
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        written(spark.range(5), "first")
        1 / 0
    assert _tables(spark) == before


def test_components_leave_one_table(spark):
    before = _tables(spark)
    links = spark.createDataFrame([(5, 9), (9, 2), (7, 8), (3, 3)], "a long, b long")
    found = {tuple(r) for r in connected_components(links).collect()}
    assert found == {(2, 2), (5, 2), (9, 2), (7, 7), (8, 7)}
    assert len(_tables(spark) - before) == 1

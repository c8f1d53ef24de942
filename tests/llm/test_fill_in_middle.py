"""Fill-in-the-middle texts against plain splitting, and exact round trips.

All texts are made up for the tests, marks included.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplegraph.llm.fill_in_middle import Units, WaveletMatrix, fill_in_middle, middle_cuts, restored_text

UNITS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "word": r"[^\s]*\s|[^\s]+", "character": r"(?s)."}


def test_rank_and_select_equal_counting():
    rng = np.random.default_rng(3)
    for size in (0, 1, 63, 64, 65, 700):
        values = rng.integers(0, 4, size).astype(np.uint8)
        matrix = WaveletMatrix(values, 2)
        for value in range(4):
            places = np.flatnonzero(values == value)
            assert [matrix.select(value, i) for i in range(len(places))] == places.tolist()
            assert [matrix.rank(value, end) for end in range(size + 1)] == [int((values[:end] == value).sum()) for end in range(size + 1)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    pieces = ["\n", "\n", " ", ".", "é", "word", "𝄞", "<", ">", "\t", "!", "<S"]
    made = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(80)]
    return [*made, None, "", "\n", "\n\n", "no line end", "a mark <M> inside", "ends with <", "x\n" * 200_000, "long line " * 50_000]


@pytest.mark.parametrize("unit", list(UNITS))
def test_unit_ends_equal_a_plain_split(texts, unit):
    for text in texts[:85]:
        found = re.findall(UNITS[unit], text or "")
        units = Units(text or "", unit)
        assert [units.end(k) for k in range(units.count + 1)] == np.cumsum([0, *map(len, found)]).tolist()


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, _, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    lines = re.findall(UNITS["line"], text)
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version_and_restore(spark, texts):
    rows = [*enumerate(texts), (3, "a repeated\nid"), (None, "no\nid")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    got = fill_in_middle(frame).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert [(r.units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got] == [_expected(i, t) for i, t in rows]
    assert [r.restored for r in got] == [t or "" for _, t in rows]
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["word", "sentence"])
def test_other_units_and_shares_restore(spark, texts, unit):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = fill_in_middle(frame, unit, cut_percent=60, spm_percent=100).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    rows = got.collect()
    assert [r.restored for r in rows] == [t or "" for t in texts]
    assert {r.form for r in rows} == {"plain", "spm"} and sum(r.form == "plain" for r in rows) > 15


def test_digests_of_a_whole_table(spark, data_dir, tmp_path):
    rows = [(1, "a\nb\nc"), (2, None), (3, "x <P> y")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in middle_cuts(spark, str(tmp_path)).collect():
        text = dict(rows)[r.doc_id]
        units, form, prefix, middle, output = _expected(r.doc_id, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (units, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []

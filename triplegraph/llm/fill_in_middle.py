"""Fill-in-the-middle training texts, cut at boundaries found by rank queries.

A text is seen as a sequence of character classes, held in a wavelet matrix: one
bit vector per bit of the class, each ordered by the bits before it.  A rank
query counts a class up to a position by one step per bit vector.  A unit of
text (a line, a sentence, a word, a character) ends with a character of certain
classes, so the sum of their ranks is the number of boundaries up to a position.
The cut after k units is found by select where one class ends a unit, and by
bisection on the summed ranks where several do.

The cut text is written as prefix, suffix, middle (``psm``) or as suffix, prefix,
middle (``spm``), each behind its mark, so that a model learns to fill the gap.
What is cut and how depends on the id alone, so reruns agree.

Defined cases: a null text counts as an empty one; an empty text, and one that
holds a mark itself, stays as it is (``plain``); a missing id counts as an empty
one, and rows that repeat an id are cut at the same numbers; no text is
shortened, whatever its length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of characters, and the classes that end a unit of each kind.
INSIDE, LINE_END, SPACE, STOP = range(4)
CLASS_BITS = 2
UNIT_ENDS = {
    "line": (LINE_END,),
    "sentence": (LINE_END, STOP),
    "word": (LINE_END, SPACE),
    "character": (INSIDE, LINE_END, SPACE, STOP),
}

_CLASSES = np.zeros(128, np.uint8)
_CLASSES[[ord(c) for c in "\t\v\f\r "]] = SPACE
_CLASSES[[ord(c) for c in ".!?"]] = STOP
_CLASSES[ord("\n")] = LINE_END

# Bits whose ones are counted together; only these counts and the bits are kept.
_WORD = 64


class BitVector:
    """Bits in words of 64 with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        self.size = len(bits)
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, end: int) -> int:
        """How many of the first ``end`` bits are set."""
        word, rest = divmod(end, _WORD)
        return int(self.before[word]) + (int(self.words[word]) & ((1 << rest) - 1)).bit_count()

    def place(self, bit: int, count: int) -> int:
        """Position of the ``count``-th (from 0) bit that equals ``bit``."""
        before = self.before if bit else np.arange(len(self.before), dtype=np.int64) * _WORD - self.before
        word = int(np.searchsorted(before, count, side="right")) - 1
        left = int(self.words[word]) if bit else ~int(self.words[word]) & ((1 << _WORD) - 1)
        for _ in range(count - int(before[word])):
            left &= left - 1
        return word * _WORD + (left & -left).bit_length() - 1


class WaveletMatrix:
    """Rank and select over a sequence of small numbers."""

    def __init__(self, values: np.ndarray, bits: int):
        self.size = len(values)
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range(bits)):
            ones = (values >> shift & 1).astype(bool)
            vector = BitVector(ones)
            self.levels.append((shift, vector, self.size - vector.ones(self.size)))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs among the first ``end`` numbers."""
        start = 0
        for shift, vector, zeros in self.levels:
            if value >> shift & 1:
                start, end = zeros + vector.ones(start), zeros + vector.ones(end)
            else:
                start, end = start - vector.ones(start), end - vector.ones(end)
        return end - start

    def select(self, value: int, count: int) -> int:
        """Position of the ``count``-th occurrence (from 0) of ``value``."""
        start = 0
        for shift, vector, zeros in self.levels:
            start = zeros + vector.ones(start) if value >> shift & 1 else start - vector.ones(start)
        place = start + count
        for shift, vector, zeros in reversed(self.levels):
            one = value >> shift & 1
            place = vector.place(one, place - zeros if one else place)
        return place


class Units:
    """The units of one kind in a text, and where they end."""

    def __init__(self, text: str, unit: str = "line"):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.matrix = WaveletMatrix(np.where(points < 128, _CLASSES[np.minimum(points, 127)], INSIDE).astype(np.uint8), CLASS_BITS)
        self.ends = UNIT_ENDS[unit]
        self.length = len(points)
        self.closed = self.boundaries(self.length)
        # What follows the last boundary is a unit without an end of its own.
        self.count = self.closed + (self.length > self.end(self.closed))

    def boundaries(self, end: int) -> int:
        """How many units end within the first ``end`` characters."""
        return sum(self.matrix.rank(value, end) for value in self.ends)

    def end(self, units: int) -> int:
        """Number of characters in the first ``units`` units."""
        if units == 0:
            return 0
        if units > self.closed:
            return self.length
        if len(self.ends) == 1:
            return self.matrix.select(self.ends[0], units - 1) + 1
        low, high = units, self.length
        while low < high:
            middle = (low + high) // 2
            if self.boundaries(middle) < units:
                low = middle + 1
            else:
                high = middle
        return low


class Cut(NamedTuple):
    """Units of a text, the form it takes, and its cuts in characters."""

    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def cut_text(text: str | None, numbers: tuple[int, int, int, int], unit: str, cut_percent: int, spm_percent: int) -> Cut:
    """Cut one text by four numbers that were drawn for it."""
    text = text or ""
    units = Units(text, unit)
    first, second, whether, order = numbers
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= cut_percent:
        return Cut(units.count, "plain", None, None, text)
    start, end = map(units.end, sorted((first % (units.count + 1), second % (units.count + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < spm_percent:
        return Cut(units.count, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
    return Cut(units.count, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")


def _drawn(doc_id: Column, seed: int) -> Column:
    """Four numbers from the first 32 hexadecimal digits of a digest of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(
    documents: DataFrame, unit: str = "line", cut_percent: int = 100, spm_percent: int = 50, seed: int = 7
) -> DataFrame:
    """Turn every row of ``documents`` (doc_id, text) into a training text.

    ``cut_percent`` of the texts are cut, ``spm_percent`` of those with the suffix
    first.  Columns: doc_id, units, form (plain, psm or spm), prefix_chars and
    middle_chars (null for plain texts), output.
    """

    @F.pandas_udf("units long, form string, prefix_chars long, middle_chars long, output string")
    def cut(text: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        rows = [cut_text(t, tuple(map(int, n)), unit, cut_percent, spm_percent) for t, n in zip(text, numbers)]
        chars = {c: pd.array([getattr(r, c) for r in rows], "Int64") for c in ("prefix_chars", "middle_chars")}
        return pd.DataFrame({"units": [r.units for r in rows], "form": [r.form for r in rows], **chars, "output": [r.output for r in rows]})

    return documents.select("doc_id", cut("text", _drawn(F.col("doc_id"), seed)).alias("cut")).select("doc_id", "cut.*")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from.

    A cut text holds no mark of its own, so the marks divide the output."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    prefix = F.when(form == "psm", F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2)))
    suffix = F.when(form == "psm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))


def middle_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut at lines: its form, its cuts, and digests of the output and the restored text."""
    cut = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

"""Language identification with Kneser-Ney character models.

Every language has an interpolated Kneser-Ney model of ``ORDER`` characters: how
likely a letter is after the ones before it, where shorter contexts count in how
many different places a letter was seen.  A model is a few sorted arrays of
n-gram hashes with their probabilities.  A text gets the language whose model
needs the fewest bits a character for the whole text.

The models are learnt from about ``TEXTS`` texts of each language, chosen by a
hash of their ids.  Another part of those texts, which no model counts, shows how
many bits a character texts of that language need; a text that needs more than
nearly all of them isn't ``accepted`` and has a lower score.  A language with fewer
than ``CALIBRATED`` texts is learnt from all of them, and has no such limit.  The
``LANGUAGES`` most frequent languages get a model, so that a column full of
mistakes can't ask for any number of them.

Defined cases: a null text, or one without letters, is ``und`` with score 0; texts
without a language aren't learnt from; if nothing can be learnt, all is ``und``; an
empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table, stored

ORDER = 4
TEXTS = 3000
CALIBRATED = 50
LANGUAGES = 500
UNKNOWN = "und"

# Of the chosen texts, one in this many is kept for calibration.
_CALIBRATION = 5
_DISCOUNT = 0.75
# Characters that are looked up together.
_BLOCK = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_codes(text: str | None) -> np.ndarray:
    """Lower-case letters of a text with one space for all between words."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32)
    if not (codes != 32).any():
        return np.empty(0, np.uint32)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    single = np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])
    return np.concatenate([np.full(ORDER - 2, 32, np.uint32), codes[single]])


def ngrams(codes: np.ndarray) -> list[np.ndarray]:
    """The columns of all n-grams of ``ORDER`` characters."""
    return [codes[i : len(codes) - ORDER + 1 + i] for i in range(ORDER)]


def _hashes(columns: list[np.ndarray]) -> np.ndarray:
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX + column.astype(np.uint64)
    return mixed


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys in a sorted array, and which are there."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


class KneserNeyModel:
    """Character probabilities of one language, in sorted hash arrays."""

    def __init__(self, columns: list[np.ndarray], counts: np.ndarray):
        # From the longest n-grams down: a shorter one counts the different
        # characters it was seen after.
        levels = [(columns, counts.astype(float))]
        while len(levels[0][0]) > 1:
            shorter = levels[0][0][1:]
            _, first, places = np.unique(_hashes(shorter), return_index=True, return_counts=True)
            levels.insert(0, ([c[first] for c in shorter], places.astype(float)))
        self.levels = []
        letters, seen = levels[0]
        self.unseen = 0.5 / (seen.sum() + 0.5 * (len(seen) + 1))
        likely = (seen + 0.5) / (seen.sum() + 0.5 * (len(seen) + 1))
        self._keep(letters, likely, None, None)
        for grams, seen in levels[1:]:
            contexts, group, kinds = np.unique(_hashes(grams[:-1]), return_inverse=True, return_counts=True)
            total = np.bincount(group, seen)
            back_off = _DISCOUNT * kinds / total
            keys, shorter, *_ = self.levels[-1]
            below = shorter[_find(keys, _hashes(grams[1:]))[0]]
            likely = np.maximum(seen - _DISCOUNT, 0) / total[group] + back_off[group] * below
            self._keep(grams, likely, contexts, back_off)

    def _keep(self, grams, likely, contexts, back_off) -> None:
        keys = _hashes(grams)
        order = np.argsort(keys)
        self.levels.append((keys[order], likely[order], contexts, back_off))

    def bits(self, columns: list[np.ndarray]) -> np.ndarray:
        """Bits that each n-gram's last character needs."""
        likely = np.full(len(columns[0]), self.unseen)
        for size, (keys, known, contexts, back_off) in enumerate(self.levels, 1):
            grams = columns[len(columns) - size :]
            if contexts is not None:
                places, there = _find(contexts, _hashes(grams[:-1]))
                likely = np.where(there, back_off[places] * likely, likely)
            places, there = _find(keys, _hashes(grams))
            likely = np.where(there, known[places], likely)
        return -np.log2(likely)


@dataclass
class LanguageIdentifier:
    """Models by language, with the bits a character that are usual at most."""

    names: list[str]
    models: list[KneserNeyModel]
    usual: np.ndarray

    def needed_bits(self, texts) -> np.ndarray:
        """Bits a character by text and language; texts without letters: nan."""
        result = np.full((len(texts), len(self.models)), np.nan)
        block, places, size = [], [], 0
        for place, text in enumerate(texts):
            codes = letter_codes(text)
            if len(codes):
                block.append(ngrams(codes))
                places.append(place)
                size += len(codes)
            if block and (size >= _BLOCK or place == len(texts) - 1):
                result[places] = self._block_bits(block)
                block, places, size = [], [], 0
        if block:
            result[places] = self._block_bits(block)
        return result

    def _block_bits(self, block: list[list[np.ndarray]]) -> np.ndarray:
        columns = [np.concatenate(column) for column in zip(*block)]
        lengths = np.array([len(grams[0]) for grams in block])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        _, first, inverse = np.unique(_hashes(columns), return_index=True, return_inverse=True)
        distinct = [column[first] for column in columns]
        return np.stack([np.add.reduceat(m.bits(distinct)[inverse], starts) / lengths for m in self.models], axis=1)

    def identify(self, texts) -> pd.DataFrame:
        """Language, score and whether the text looks like that language."""
        if not self.models:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        bits = self.needed_bits(texts)
        known = ~np.isnan(bits[:, 0])
        bits = np.where(known[:, None], bits, 0.0)
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        # A bit a character more makes a language eight times less likely.
        share = 1 / np.exp2(3 * (least[:, None] - bits)).sum(axis=1)
        usual = self.usual[best]
        score = np.where(known, share * np.minimum(1, usual / np.maximum(least, 1e-9)), 0.0)
        names = np.where(known, np.array(self.names, dtype=object)[best], UNKNOWN)
        return pd.DataFrame({"lang_pred": names, "score": score, "accepted": known & (least <= usual)})


def is_held_out(doc_id: Column) -> Column:
    """Every fourth id by checksum is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _chosen_texts(documents: DataFrame, texts: int) -> DataFrame:
    """About ``texts`` rows of each language; calibrate marks a part of them."""
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).orderBy(F.col("texts").desc(), "lang").limit(LANGUAGES)
    shares = stored(sizes.select("lang", F.least(F.lit(1.0), F.lit(float(texts)) / F.col("texts")).alias("share")), "language-shares")
    # Two hashes: which texts are chosen mustn't decide which of them calibrate.
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    calibrate = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(_CALIBRATION)) == 0
    chosen = stored(
        known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select(
            "lang", "text", calibrate.alias("calibrate"), F.col("text").rlike(r"\p{L}").alias("letters")
        ),
        "chosen-texts",
    )
    enough = chosen.groupBy("lang").agg((F.count_if("letters") >= CALIBRATED).alias("enough"))
    return chosen.join(F.broadcast(enough), "lang").select("lang", "text", (F.col("calibrate") & F.col("enough")).alias("calibrate"))


def learn_languages(documents: DataFrame, texts: int = TEXTS) -> LanguageIdentifier:
    """Learn models from ``documents`` (doc_id, text, lang)."""
    chosen = stored(_chosen_texts(documents, texts), "language-texts")

    def count(batches):
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                grams = [ngrams(codes) for text in rows["text"] if len(codes := letter_codes(text))]
                if grams:
                    columns = [np.concatenate(column).astype(np.int64) for column in zip(*grams)]
                    _, first, seen = np.unique(_hashes(columns), return_index=True, return_counts=True)
                    yield pd.DataFrame({f"c{i}": column[first] for i, column in enumerate(columns)} | {"seen": seen, "lang": lang})

    characters = [f"c{i}" for i in range(ORDER)]
    schema = ", ".join(f"{c} long" for c in characters) + ", seen long, lang string"
    counts = (
        chosen.where("NOT calibrate").select("lang", "text").mapInPandas(count, schema)
        .groupBy("lang", *characters).agg(F.sum("seen").alias("seen")).toPandas()
    )
    names = sorted(counts["lang"].unique())
    models = []
    for name in names:
        rows = counts[counts["lang"] == name].sort_values(characters)
        models.append(KneserNeyModel([rows[c].to_numpy(np.uint32) for c in characters], rows["seen"].to_numpy()))
    identifier = LanguageIdentifier(names, models, np.full(len(names), np.inf))
    if models:
        rows = chosen.where("calibrate").select("lang", _own_bits(chosen.sparkSession, identifier)("text", "lang").alias("bits"))
        usual = {r["lang"]: r["bits"] for r in rows.groupBy("lang").agg(F.percentile_approx("bits", 0.995).alias("bits")).collect()}
        identifier.usual = np.array([usual.get(name) or np.inf for name in names])
    return identifier


def _own_bits(spark: SparkSession, identifier: LanguageIdentifier):
    shared = spark.sparkContext.broadcast(identifier)

    @F.pandas_udf("double")
    def own_bits(text: pd.Series, lang: pd.Series) -> pd.Series:
        names = {name: i for i, name in enumerate(shared.value.names)}
        bits = shared.value.needed_bits(text.tolist())
        return pd.Series([row[names[name]] if name in names else np.nan for row, name in zip(bits, lang)]).replace(np.nan, None)

    return own_bits


def identify_languages(documents: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """For every row of ``documents`` (doc_id, text): lang_pred, score, accepted."""
    shared = documents.sparkSession.sparkContext.broadcast(identifier)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(text: pd.Series) -> pd.DataFrame:
        return shared.value.identify(text.tolist())

    return documents.select("doc_id", identify("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the language its whole text is written in."""
    documents = read_table(spark, tables_dir, "documents")
    found = identify_languages(documents, learn_languages(documents.select("doc_id", "text", "lang")))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")

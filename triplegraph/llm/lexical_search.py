"""Ranked lexical search with Block-Max MaxScore over compressed shards.

Documents are indexed in shards of bounded size.  A shard holds, per term, the
documents with the term and how often each holds it, in blocks of 128; a
block's largest count and shortest text bound the score of everything in it, so
the index needs no corpus statistics.  These follow from the shards.

Within a shard, the lists of a query are taken by their bounds, highest first.
Once the bounds of the lists that remain can't bring a new document among the
best, these lists are non-essential: they only add to documents found before, and
a document whose score and block bounds together stay below the threshold is
given up before any block is decompressed for it.  The threshold is that of the best
documents seen so far by the task, whatever their shard; Spark merges the best
of all tasks.  All bounds are exact, so no document is missed.

Score of a document for a query, in whole numbers (``//`` rounds down): the sum over
the query's terms, repeats included, of ``w * (10**9 * tf // (1000 * tf + 8 * m))``
with ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
``m = 25 + 75 * n * N // L``, for N texts with terms, of L terms in all, n of them in
this text.

Defined cases: a null text has no terms and is never found, like one without
terms; a query without terms finds nothing; queries that share an id are ranked each for
itself; a missing document id ranks last among equal scores; rows that repeat an
id are documents of their own; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table, stored

BEST = 10

BLOCK = 128
SHARD_DOCUMENTS = 16_384
SHARD_TERMS = 2_000_000

# Terms of the queries that are searched for in one pass over the documents.
QUERY_TERMS = 500_000

NO_ID = np.iinfo(np.int64).max

# Everything in ASCII but digits and letters parts terms; A-Z are lower-cased.
_FOLDED = bytes(i if i >= 128 else ord(chr(i).lower()) if chr(i).isalnum() else ord(" ") for i in range(256))

SHARD_SCHEMA = "doc_ids binary, lengths binary, terms array<string>, holding array<long>, lists array<binary>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


class PostingList(NamedTuple):
    """The documents of a shard that hold one term, in blocks.

    ``gaps`` and ``counts`` have one row per block and the smallest number type that
    fits; a count of 0 fills up the last block.
    """

    first: np.ndarray
    most: np.ndarray
    shortest: np.ndarray
    gaps: np.ndarray
    counts: np.ndarray

    @staticmethod
    def build(places: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> PostingList:
        width = min(BLOCK, len(places))
        missing = -len(places) % width
        shape = (-1, width)
        places = np.pad(places, (0, missing), "edge").reshape(shape)
        counts = np.pad(counts, (0, missing)).reshape(shape)
        gaps = np.diff(places, axis=1, prepend=places[:, :1])
        return PostingList(
            places[:, 0].astype(np.int32), counts.max(axis=1).astype(np.int32), lengths[places].min(axis=1).astype(np.int32),
            gaps.astype(np.min_scalar_type(gaps.max())), counts.astype(np.min_scalar_type(counts.max())),
        )

    def packed(self) -> bytes:
        blocks, width = self.gaps.shape
        head = np.array([blocks, width, self.gaps.itemsize, self.counts.itemsize], np.int32)
        return b"".join(part.tobytes() for part in (head, *self))

    @staticmethod
    def unpacked(data: bytes) -> PostingList:
        blocks, width, gap_size, count_size = np.frombuffer(data, np.int32, 4).tolist()
        per_block = np.frombuffer(data, np.int32, 3 * blocks, 16).reshape(3, blocks)
        start, size = 16 + 12 * blocks, blocks * width
        gaps = np.frombuffer(data, f"u{gap_size}", size, start).reshape(blocks, width)
        counts = np.frombuffer(data, f"u{count_size}", size, start + size * gap_size).reshape(blocks, width)
        return PostingList(*per_block, gaps, counts)

    def read(self, blocks: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Places and counts of the chosen blocks."""
        counts = self.counts[blocks].astype(np.int64)
        places = self.first[blocks, None] + np.cumsum(self.gaps[blocks], axis=1, dtype=np.int64)
        held = counts > 0
        return places[held], counts[held]


class Corpus(NamedTuple):
    """N and L: texts with terms, and their terms in all."""

    texts: int
    terms: int

    def saturation(self, lengths: np.ndarray) -> np.ndarray:
        return 100 - 75 + 75 * lengths.astype(np.int64) * self.texts // self.terms

    def weight(self, holding: int) -> int:
        return math.floor(1000 * math.log((2 * self.texts + 2) / (2 * holding + 1)))


def _part(counts: np.ndarray, saturation: np.ndarray) -> np.ndarray:
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * saturation)


def index_documents(documents: DataFrame, terms: set[bytes] | None = None) -> DataFrame:
    """Index shards of ``documents`` (doc_id, text), as a written table.

    ``terms`` restricts the lists to the terms that queries will ask for.  One row
    per shard; its size is bounded, but for a single text longer than a shard.
    """
    wanted = None if terms is None else documents.sparkSession.sparkContext.broadcast(frozenset(terms))

    def shard(ids: list, lengths: list[int], counted: list[Counter]) -> pd.DataFrame:
        vocabulary: dict[bytes, int] = {}
        numbers = np.array([vocabulary.setdefault(t, len(vocabulary)) for c in counted for t in c], np.int64)
        counts = np.array([n for c in counted for n in c.values()], np.int64)
        places = np.repeat(np.arange(len(counted)), [len(c) for c in counted])
        order = np.argsort(numbers, kind="stable")
        edges = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(vocabulary)))]).tolist()
        places, counts, sizes = places[order], counts[order], np.array(lengths, np.int64)
        lists = [PostingList.build(places[a:b], counts[a:b], sizes).packed() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            "doc_ids": [np.array(ids, np.int64).tobytes()],
            "lengths": [sizes.tobytes()],
            "terms": [[t.decode("utf-8", "surrogatepass") for t in vocabulary]],
            "holding": [np.diff(edges)],
            "lists": [lists],
        })

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, counted, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms_of(text)
                if not found:
                    continue
                ids.append(NO_ID if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(found))
                counted.append(Counter(found if wanted is None else filter(wanted.value.__contains__, found)))
                size += len(found)
                if len(ids) >= SHARD_DOCUMENTS or size >= SHARD_TERMS:
                    yield shard(ids, lengths, counted)
                    ids, lengths, counted, size = [], [], [], 0
        if ids:
            yield shard(ids, lengths, counted)

    # A column of ids with a gap would reach Python as floats, which can't hold every id.
    ids = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return stored(ids.mapInPandas(build, SHARD_SCHEMA), "search-shards")


class Shard:
    """One shard, ready to be searched."""

    def __init__(self, row, corpus: Corpus):
        self.ids = np.frombuffer(row.doc_ids, np.int64)
        self.saturation = corpus.saturation(np.frombuffer(row.lengths, np.int64))
        self.lists = dict(zip(row.terms, row.lists))
        self.corpus = corpus
        self.opened: dict[str, tuple[PostingList, np.ndarray]] = {}

    def open(self, term: str) -> tuple[PostingList, np.ndarray] | None:
        """A term's list and the bounds of its blocks, for a weight of one."""
        if term not in self.opened and term in self.lists:
            postings = PostingList.unpacked(self.lists[term])
            self.opened[term] = postings, _part(postings.most, self.corpus.saturation(postings.shortest))
        return self.opened.get(term)

    def search(self, weights: dict[str, int], best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best documents, none of them below ``least``."""
        lists = [(weight * int(bounds.max()), weight, postings, weight * bounds)
                 for term, weight in weights.items() if (opened := self.open(term)) for postings, bounds in [opened]]
        lists.sort(key=lambda entry: -entry[0])
        left = sum(bound for bound, *_ in lists)
        scores = np.zeros(len(self.ids), np.int64)
        found = np.empty(0, np.int64)
        essential = True
        for bound, weight, postings, bounds in lists:
            if essential and left < least:
                # What only the remaining lists hold can't be among the best.
                essential, found = False, np.flatnonzero(scores)
            if essential:
                places, counts = postings.read()
            else:
                found = found[scores[found] + left >= least]
                blocks = np.searchsorted(postings.first, found, side="right") - 1
                reached = (blocks >= 0) & (scores[found] + (left - bound) + bounds[blocks] >= least)
                # Given up: even with this block's bound the document stays below the threshold.
                possible = reached | (scores[found] + (left - bound) >= least)
                asked = np.unique(blocks[reached])
                found = found[possible]
                places, counts = postings.read(asked)
            scores[places] += weight * _part(counts, self.saturation[places])
            left -= bound
            candidates = scores if essential else scores[found]
            if len(candidates) >= best:
                # Scores only grow, so the best so far bound the final ones from below.
                least = max(least, int(np.partition(candidates, -best)[-best]))
        found = np.flatnonzero(scores) if essential else found
        found = found[scores[found] >= max(least, 1)]
        return found, scores[found]


def _best_of_tasks(shards: DataFrame, queries: list[dict[str, int]], corpus: Corpus, best: int) -> DataFrame:
    """Per task and query (its position), the best documents of the task's shards."""
    shared = shards.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leading = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(shared.value)
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row, corpus)
                for number, weights in enumerate(shared.value):
                    ids, scores = leading[number]
                    places, new = shard.search(weights, best, int(scores[-1]) if len(scores) == best else 0)
                    ids, scores = np.concatenate([ids, shard.ids[places]]), np.concatenate([scores, new])
                    order = np.lexsort((ids, -scores))[:best]
                    leading[number] = ids[order], scores[order]
        counts = [len(ids) for ids, _ in leading]
        if sum(counts):
            ids, scores = map(np.concatenate, zip(*leading))
            yield pd.DataFrame({"query": np.repeat(np.arange(len(counts)), counts), "doc_id": ids, "score": scores})

    return shards.mapInPandas(search, "query long, doc_id long, score long")


def _blocks_of_queries(queries: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    block, size = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        terms = Counter(terms_of(row.text))
        if terms:
            block.append((row.item_id, terms))
            size += len(terms)
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each query (item_id, text).

    Queries are taken in blocks of bounded size, each against all documents.
    Columns: item_id, rank (from 1), doc_id, score; equal scores by ascending doc_id.
    """
    spark = documents.sparkSession
    item_type = queries.schema["item_id"].dataType.simpleString()
    answers = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in _blocks_of_queries(queries):
        shards = index_documents(documents, {t for _, terms in block for t in terms})
        sizes = shards.select((F.length("doc_ids") / 8).cast("long").alias("texts"), "lengths")
        corpus = _corpus(sizes)
        if corpus.texts == 0:
            continue
        held = shards.select(F.explode(F.arrays_zip("terms", "holding")).alias("list")).groupBy("list.terms").agg(F.sum("list.holding"))
        weights = {term: corpus.weight(holding) for term, holding in held.collect()}
        texts = [{t.decode("utf-8", "surrogatepass"): n for t, n in terms.items()} for _, terms in block]
        weighted = [{t: n * weights[t] for t, n in terms.items() if weights.get(t)} for terms in texts]
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        top = _best_of_tasks(shards, weighted, corpus, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, item_id {item_type}")
        doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
        answers = answers.union(stored(top.join(items, "query").select("item_id", "rank", doc_id, "score"), "search-results"))
    return answers


def _corpus(sizes: DataFrame) -> Corpus:
    @F.pandas_udf("long")
    def total(lengths: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(part, np.int64).sum()) for part in lengths], dtype="int64")

    row = sizes.agg(F.sum("texts").alias("texts"), F.sum(total("lengths")).alias("terms")).first()
    return Corpus(row.texts or 0, row.terms or 0)


def passages_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search_documents(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )

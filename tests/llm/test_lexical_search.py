"""Ranked search against scoring every document for every query.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from triplegraph.llm import lexical_search
from triplegraph.llm.lexical_search import PostingList, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranked(documents, queries, best):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    counted = [(doc_id, terms, sum(terms.values())) for doc_id, terms in counted if terms]
    n_texts, n_terms = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, terms, _ in counted for t in terms)
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, terms, n in counted:
            m = 100 - 75 + 75 * n * n_texts // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                for t in _terms(text) if t in terms
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:best], 1)]
    return rows


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    frequent, rare = [f"f{i}" for i in range(12)], [f"r{i}" for i in range(900)]
    rows = [(i, " ".join(rng.choices(frequent, k=rng.randint(1, 60)) + rng.choices(rare, k=rng.randint(0, 5)))) for i in range(1_500)]
    rows += [(5_000 + i, rows[7][1]) for i in range(30)]
    rows += [(6_000, None), (6_001, ""), (6_002, "--"), (7, "F1, r5"), (None, rows[7][1]), (6_003, "É É Été f1"), (2**60 + 1, "r1 r2 r3 " * 9_000)]
    return rows


@pytest.fixture(scope="module")
def queries(documents):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.sample(text.split(), min(len(text.split()), 25)))) for i, (_, text) in enumerate(documents[:40])]
    return rows + [(100, documents[7][1]), (101, "R1 r1 F2"), (102, "unknown"), (103, None), (None, "f3"), (101, "été É")]


@pytest.mark.parametrize(("shard", "block", "terms"), [(16_384, 128, 500_000), (100, 8, 150)])
def test_ranks_equal_full_scoring(spark, monkeypatch, documents, queries, shard, block, terms):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms)
    frame = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, rank int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = search_documents(frame, asked)
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(_ranked(documents, queries, 10), key=key)


@pytest.mark.parametrize("size", [1, 7, 128, 129, 5_000])
def test_lists_survive_packing(size):
    rng = np.random.default_rng(size)
    places = np.sort(rng.choice(20_000, size, replace=False))
    counts, lengths = rng.integers(1, 400, size), rng.integers(1, 90_000, 20_000)
    postings = PostingList.unpacked(PostingList.build(places, counts, lengths).packed())
    read = postings.read()
    assert (read[0] == places).all() and (read[1] == counts).all()
    assert (postings.most.max(), postings.shortest.min()) == (counts.max(), lengths[places].min())


def test_pruning_reads_less_and_finds_the_same(monkeypatch, documents, queries):
    """A shard searched with a threshold reads fewer blocks than the lists hold."""
    import pandas as pd

    counted = [Counter(lexical_search.terms_of(t)) for _, t in documents if lexical_search.terms_of(t)]
    lengths = np.array([sum(c.values()) for c in counted], np.int64)
    vocabulary = sorted({t for c in counted for t in c})
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    lists = []
    for term in vocabulary:
        places = np.array([i for i, c in enumerate(counted) if term in c])
        lists.append(PostingList.build(places, np.array([counted[i][term] for i in places]), lengths).packed())
    row = pd.Series({"doc_ids": np.arange(len(counted)).tobytes(), "lengths": lengths.tobytes(), "terms": [t.decode() for t in vocabulary], "lists": lists})
    corpus = lexical_search.Corpus(len(counted), int(lengths.sum()))
    holding = Counter(t for c in counted for t in c)
    read, whole = [0], PostingList.read

    def counting(self, blocks=slice(None)):
        read[0] += len(self.first[blocks])
        return whole(self, blocks)

    monkeypatch.setattr(PostingList, "read", counting)
    blocks = 0
    for _, text in queries[:40]:
        shard = lexical_search.Shard(row, corpus)
        weights = {t.decode(): n * corpus.weight(holding[t]) for t, n in Counter(lexical_search.terms_of(text)).items()}
        places, scores = shard.search(weights, 10, 0)
        blocks += sum(len(postings.first) for postings, _ in shard.opened.values())
        all_places, all_scores = shard.search(weights, len(counted), 0)
        assert sorted(zip(-scores, places))[:10] == sorted(zip(-all_scores, all_places))[:10]
    assert read[0] < 1.8 * blocks


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert search_documents(nothing, asked).collect() == []
    assert search_documents(spark.createDataFrame([(1, "one")], "doc_id long, text string"), asked.where("item_id = 2")).collect() == []

"""Tokens, languages, quality and source mixing on small made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triplegraph.llm import bpe_automaton, languages, mixing, quality

ODD_TEXTS = [
    None, "", " \n\t", "aaa aaaa aaaaa aaaaaaaaaaa", "Don't SHOUT, they'll say 'no'...", "ΑΣ Σ ς İstanbul ﬁ ½ ١٢٣",
    "<|endoftext|>hi<|startoftext|><|endoftext|", "é é \u0085x\u001cy  z", "👍🏽 中文 ok", "x" * 5000,
]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe_automaton.TOKENIZER_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_tokens_equal_the_tokenizers_library(reference):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices("aabcdehinorst'  <>|12.,éßσ中\t\n", k=60)) for _ in range(2000)]
    ours = bpe_automaton.read_tokenizer(bpe_automaton.default_tokenizer_path())
    for text in texts:
        expected = reference.encode(text or "", add_special_tokens=False).ids
        assert ours.encode(text) == expected, text
        assert ours.decode(expected) == reference.decode(expected, skip_special_tokens=False)


def test_automaton_of_a_small_merge_list():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "a.", "b.", "aa", "ab.", "aaab."])}
    automaton = bpe_automaton.TokenAutomaton(vocabulary, [("a", "a"), ("a", "b."), ("aa", "ab.")], ".")
    names = list(vocabulary)
    spelled = {w: [names[t] for t in automaton.encode(w.encode())] for w in ("aaa", "aaab", "aab", "aaaab")}
    assert spelled == {"aaa": ["aa", "a."], "aaab": ["aaab."], "aab": ["aa", "b."], "aaaab": ["aa", "aa", "b."]}


def test_documents_are_encoded_and_decoded_in_whole(spark, reference):
    frame = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    encoded = bpe_automaton.encode_documents(frame)
    rows = {r.doc_id: r for r in encoded.collect()}
    decoded = {r.doc_id: r.decoded for r in bpe_automaton.decode_tokens(encoded).collect()}
    for place, text in enumerate(ODD_TEXTS):
        expected = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[place].token_ids == expected and rows[place].n_tokens == len(expected)
        assert decoded[place] == reference.decode(expected, skip_special_tokens=False)


def test_languages_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = languages.document_languages(spark, f"{data_dir}/sf0.01")
    held_out = found.where("held_out").join(documents.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_kneser_ney_probabilities_add_up():
    codes = languages.letter_codes("the cat sat on the mat and the rat ate the cat")
    columns = languages.ngrams(codes)
    distinct, seen = np.unique(np.stack(columns, axis=1), axis=0, return_counts=True)
    model = languages.KneserNeyModel(list(distinct.T), seen)
    letters = np.append(np.unique(codes), ord("q"))  # q stands for all letters never seen
    for context in ("the", " ca", "zzz"):
        given = [np.full(len(letters), ord(c), np.uint32) for c in context]
        likely = np.exp2(-model.bits([*given, letters]))
        assert likely.sum() == pytest.approx(1)


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, t, "en") for i, t in enumerate(["some words here", "more words there", "words again"] * 10)]
    learnt = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = learnt.identify([None, "", "123 !?", "words"])
    assert list(found["lang_pred"]) == ["und", "und", "und", "en"]
    assert found["score"].between(0, 1).all()
    nothing = languages.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert list(nothing.identify(["words", None])["lang_pred"]) == ["und", "und"]


def test_languages_with_a_single_text_are_learnt(spark):
    rows = [(i, f"some words {i}", f"l{i}") for i in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learnable = {r.lang for r in frame.where(~languages.is_held_out(F.col("doc_id"))).collect()}
    assert set(languages.learn_languages(frame).names) == learnable


def test_quality_of_held_out_texts(spark, data_dir):
    scores = quality.quality_scores(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held_out = scores.where("held_out").join(labels, "doc_id")
    assert held_out.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95
    assert scores.where("score < 0 OR score > 1").isEmpty()


def test_pu_risk_separates_what_no_label_names():
    rng = np.random.default_rng(0)
    width = len(quality.text_features(""))
    good, bad = rng.normal(0, 1, (900, width)), rng.normal(1, 1, (300, width))
    model = quality.fit_pu_model(good[:300], np.vstack([good[300:], bad]), 2 / 3)
    score = lambda rows: model.standardised(rows) @ model.weights + model.bias
    assert (score(good) > 0).mean() > 0.9 and (score(bad) < 0).mean() > 0.9


def test_quality_without_labels_is_undecided(spark):
    documents = spark.createDataFrame([(1, "a text"), (None, None), (2, "")], "doc_id long, text string")
    model = quality.learn_quality(documents, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int"))
    assert [r[0] for r in documents.select(quality.score_texts(F.col("text"), model)).collect()] == [0.5] * 3


def test_the_sample_is_what_sorting_all_ids_gives(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    chance = F.xxhash64("doc_id")
    for most in (0, 50, 20_000):
        expected = [r.doc_id for r in ids.orderBy(chance, "doc_id").limit(most).collect()]
        assert [r.doc_id for r in quality._some(ids, most, 20_000).orderBy(chance, "doc_id").collect()] == expected


def test_repeated_ids_count_once_in_the_training_sample(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"text {i} " * (j + 1)) for i in range(60) for j in range(5)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    samples = []
    monkeypatch.setattr(quality, "fit_pu_model", lambda good, mixed, prior: samples.append((len(good), len(mixed))))
    quality.learn_quality(documents, labels, positives=10, unlabelled=20)
    assert samples == [(10, 20)]


def _targets(sizes, weights=(3, 1, 2), budget=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_sources, targets = budget * sum(sizes.values()), set(names), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > most * sizes[s]}
        for s in full or open_sources:
            targets[s] = most * sizes[s] if full else level * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def test_sources_meet_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", "D", None, "é"])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "x", "tiny"), (None, "no id", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_shares(frame).join(frame.select("doc_id", "source"), "doc_id").collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = _targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for row in mixed:
        assert row.source_size == sizes[row.source] and row.taken <= 2 * row["size"]
        assert row.target == pytest.approx(targets[row.source])
        taken[row.source] += row.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60
    assert sorted(mixing.mix_shares(frame).select("doc_id", "taken").collect(), key=str) == sorted(
        ((r.doc_id, r.taken) for r in mixing.mix_shares(frame.repartition(7)).collect()), key=lambda r: f"Row(doc_id={r[0]}, taken={r[1]})"
    )


def test_the_mixed_corpus_repeats_documents(spark):
    rows = [(i, "some words in a text", "s", i) for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, repeats long")
    mixed = mixing.take_mix(frame)
    assert mixed.columns == frame.columns and mixed.count() == 75
    assert mixing.take_mix(frame.where("false")).count() == 0


def test_digests_equal_those_of_the_tokenizers_library(spark, reference):
    texts = [None, "", "One <|endoftext|> two, three's 45 ÉÀ ß", "x" * 5_000, "unbelievably internationalised"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe_automaton.encoding_digests(frame).collect():
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_a_language_far_more_common_than_the_sample_is_learnt(spark):
    words = spark.range(200_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 1000 == 0, "der hund und die katze").otherwise("the dog and the cat").alias("text"),
        F.when(F.col("id") % 1000 == 0, "de").otherwise("en").alias("lang"),
    )
    chosen = languages._chosen_texts(words, 100).groupBy("lang").agg(F.count("*").alias("n"), F.count_if("calibrate").alias("kept")).collect()
    assert {r.lang for r in chosen} == {"de", "en"}
    assert all(60 < r.n < 160 and 0 < r.kept < r.n / 2 for r in chosen)

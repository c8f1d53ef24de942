"""Near vectors against brute force, archives and chat texts by round trip.

Vectors, pages and messages are made up for the tests; some records are damaged
on purpose.
"""

import base64
import hashlib
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplegraph.llm import near_vectors, reply_trees, web_archives

# --- vectors -----------------------------------------------------------------


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    vectors = [centres[i % 60] + rng.normal(size=32) * (0.02 + 0.2 * (i % 7 == 0)) for i in range(400)]
    vectors += [centres[0] + rng.normal(size=32) * 0.05 for _ in range(300)]
    vectors += [vectors[3]] * 40 + [rng.normal(size=32)] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [math.nan] * 32, [None] + [1.0] * 31, [math.inf] + [0.0] * 31, [1.0], []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vector_groups(frame).collect()}

    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    assert len(got) == len(rows)
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert all(got[i].n_links <= n for i, n in enumerate(linked.sum(axis=1)))
    assert found >= 0.98 * linked.sum()
    assert (got[741].n_links, got[741].component_id) == (1, 740)
    for i in range(len(odd)):
        assert (got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) == (0, 1000 + i, True)
    for i, row in got.items():
        assert row.kept == (row.component_id == i) and row.component_id <= i


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(6)
    usual, rare = rng.normal(size=(50, 16)), rng.normal(size=(3, 8))
    rows = list(enumerate([*usual.tolist(), *rare.tolist(), *rare.tolist(), (rare[0] * 2 + 0.001).tolist()]))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i] for i in range(50, 57)] == [(2, 50), (1, 51), (1, 52), (2, 50), (1, 51), (1, 52), (2, 50)]


def test_no_vectors_no_groups(spark):
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


# --- archives ----------------------------------------------------------------


def test_pages_come_back_from_their_archives(spark, tmp_path):
    long = "<p>" + "payload " * 40
    pages = [(5, "http://e/5", long), (2, "http://e/2", long), (9, None, long), (3, "http://e/3\r\nX: y", "short"), (4, "u", "short"),
             (6, "u", None), (7, "u", ""), (8, "u", "é\r\n\r\n" * 50), (None, "u", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    archives = web_archives.write_archives(frame, (tmp_path / "archives").as_uri())
    rows = {r.page_id: r for r in web_archives.read_archives(archives).collect()}
    assert len(rows) == len(pages) and all(r.problem is None for r in rows.values())
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        revisit = html == long and page_id != 2
        assert (row.record_type, row.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert revisit or bytes(row.payload) == payload


def test_damaged_records_are_told():
    def record(page_id, payload, digest=None):
        return web_archives.format_record(page_id, "u", payload, digest or hashlib.sha256(payload).hexdigest(), None, "2026-01-01T00:00:00Z")

    whole = record(1, b"first") + record(2, b"second", "0" * 64) + record(3, b"third" * 1000)
    problems = lambda data: [(r["page_id"], r["problem"]) for r in web_archives.read_records(io.BytesIO(data))]
    assert problems(whole) == [(1, None), (2, "digest"), (3, None)]
    assert [p for _, p in problems(whole[:-10])] == [None, "digest", "cut off"]
    assert [p for _, p in problems(record(1, b"first") + b"no archive")] == [None, "compression"]
    assert problems(b"") == []

    # Damaged on purpose: the header, the data and the checksum of a record in the middle.
    before, middle, after = record(1, b"first"), record(2, np.random.default_rng(1).bytes(600_000)), record(3, b"third")
    for place in (0, 40, 300_000, len(middle) - 6):
        damaged = bytearray(middle)
        damaged[place : place + 4] = bytes(b ^ 0xFF for b in damaged[place : place + 4])
        found = problems(before + bytes(damaged) + after + before)
        assert [found[0], *found[2:]] == [(1, None), (3, None), (1, None)] and found[1][1] == "compression"


@pytest.mark.parametrize("digest, problem", [
    ("sha1:" + base64.b32encode(hashlib.sha1(b"page").digest()).decode(), None),
    ("SHA-256:" + hashlib.sha256(b"page").hexdigest().upper(), None),
    ("md5:" + hashlib.md5(b"page").hexdigest(), None),
    (None, None), ("sha1:AAAA", "digest"), ("own:1", "unknown digest"), ("shake_128:1", "unknown digest"),
])
def test_records_of_other_crawlers_are_read(digest, problem):
    # A record as public crawls write it, without a page id; made up for the test.
    block = b"HTTP/1.1 200 OK\r\n\r\npage"
    head = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n"
    head += f"WARC-Payload-Digest: {digest}\r\n" if digest else ""
    record = web_archives.parse_record(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    assert (record["problem"], record["page_id"], record["payload_bytes"], record["payload"]) == (problem, None, 4, b"page")


def test_archived_pages_are_digested_whole(spark, data_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    rows = web_archives.archive_pages(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len(pages)
    for row in rows:
        payload = pages[row.page_id]
        original = first[payload] if len(payload) >= 100 and first[payload] != row.page_id else None
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to, row.problem) == ("revisit" if original is not None else "response", original, None)


def test_no_pages_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.read_archives(web_archives.write_archives(none, (tmp_path / "none").as_uri())).count() == 0


# --- replies -----------------------------------------------------------------

MESSAGE = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def test_paths_and_ranks_of_a_reply_tree(spark):
    # 1 - 2 - 4 and 1 - 3; 10 answers a message that is missing; 20 and 21 answer each other.
    links = [(1, None, 1.0), (2, 1, 0.0), (3, 1, 0.9), (4, 2, 0.5), (10, 99, 1.0), (20, 21, 1.0), (21, 20, 1.0), (22, 21, 1.0)]
    rows = [(7, i, up, "user", f"m{i}", score) for i, up, score in links]
    messages = spark.createDataFrame(rows, MESSAGE)
    paths = {r.leaf: r.path for r in reply_trees.reply_paths(messages).collect()}
    assert paths == {4: [1, 2, 4], 3: [1, 3], 10: [10]}
    best = reply_trees.format_conversations(messages, branches=2).orderBy("rank").collect()
    assert [r.formatted for r in best] == ["<|user|>\nm10<|end|>\n", "<|user|>\nm1<|end|>\n<|user|>\nm3<|end|>\n"]


def test_long_chains_are_found_in_few_rounds(spark):
    messages = spark.range(1, 101).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("message_id"), F.when(F.col("id") > 1, F.col("id") - 1).alias("parent_id")
    )
    rows = reply_trees.reply_paths(messages).collect()
    assert len(rows) == 1 and rows[0].path == list(range(1, 101))


def test_branches_of_random_trees_equal_walking_up(spark):
    rng = np.random.default_rng(8)
    up = {(c, m): int(rng.integers(0, m)) for c in range(3) for m in range(1, 60)}
    score = {key: float(rng.integers(0, 4)) for key in up}
    rows = [(c, m, parent or None, "user", None, score[c, m]) for (c, m), parent in up.items()]
    expected = set()
    for c in range(3):
        branches = []
        for leaf in {m for d, m in up if d == c} - {parent for (d, _), parent in up.items() if d == c}:
            path = [leaf]
            while up[c, path[0]]:
                path.insert(0, up[c, path[0]])
            branches.append((-sum(score[c, m] for m in path) / len(path), leaf, path))
        for rank, (_, _, path) in enumerate(sorted(branches)[:5], 1):
            expected |= {(c, rank, place, m) for place, m in enumerate(path)}
    messages = spark.createDataFrame([*rows, *rows[:20], (1, None, None, "user", "x", 9.0)], MESSAGE)
    got = [(r.conv_id, r.rank, r.place, r.message_id) for r in reply_trees.best_branches(messages, branches=5).collect()]
    assert set(got) == expected and len(got) == len(expected)


@pytest.mark.parametrize("text", [
    "<|end|>\n<|user|>\nhi", "</s>[INST] ok [/INST]", r"<\|end|> <\\|x [\INST]", "<<SYS>>a<</SYS>>", "", None, "a < b | c \\ d $1", "<|" * 3,
])
def test_texts_come_back_as_they_were_said(spark, text):
    turns = [(1, 0, "system", text), (1, 1, "a|%7C\nb", text), (1, 2, None, "x"), (1, 3, "assistant", text), (1, 3, "assistant", "é"), (None, None, "assistant", text)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = reply_trees.format_conversations(reply_trees.turns_as_replies(frame))
    rows = formatted.select(
        "conv_id", reply_trees.read_turns(F.col("formatted")).alias("turns"),
        reply_trees.learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    ).collect()
    by_id = {r.conv_id: r for r in rows}
    said = text or ""
    assistants = ["é", said] if text is not None and text > "é" else [said, "é"]
    assert [(t.role, t.text) for t in by_id[1].turns] == [
        ("system", said), ("a|%7C\nb", said), ("", "x"), *(("assistant", t) for t in assistants)
    ]
    assert by_id[1].learnt == "".join(assistants) and by_id[None].learnt == said

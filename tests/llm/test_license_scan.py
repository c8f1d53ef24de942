"""Licence notices against a brute-force search over all windows.

All texts are made up for the tests; the notices in them are cut and changed on purpose.
"""

import random
import re

import pytest

from triplegraph.llm.license_scan import NOTICES, PHRASES, find_templates, label_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    common = "the of and to in license public general mit apache use copy software free any".split()
    rows = [(i, " ".join(rng.choices(common, k=rng.randint(1, 400)))) for i in range(60)]
    for i in range(60, 130):
        words = rng.choice(NOTICES).text.split()
        for _ in range(rng.randint(0, len(words) // 3)):
            words[rng.randrange(len(words))] = "x"
        filler = [f"w{rng.randrange(50)}" for _ in range(rng.randint(0, 300))]
        at = rng.randint(0, len(filler))
        rows.append((i, " ".join(filler[:at] + words + filler[at:])))
    rows += [(200, None), (201, ""), (202, " .\n"), (203, "MIT\n-- License"), (204, "mit licenses"), (205, "M\u0130t License MIT\u212a license Apac\u212a")]
    rows += [(206, "mit license " * 5_000), (3, "a repeated id, Apache License"), (None, "GNU General Public License")]
    return rows


def test_phrases_equal_a_plain_search(spark, rows):
    got = label_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = []
    for doc_id, text in rows:
        words = _words(text)
        places = [
            (i, p.label) for p in PHRASES for i in range(len(words)) if words[i : i + len(p.text.split())] == p.text.split()
        ]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=key) == sorted(expected, key=key)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_every_block_with_enough_of_a_notice_is_found(spark, rows):
    got = {
        (r.doc_id, r.first_word, r.template, round(r.share, 9))
        for r in find_templates(spark.createDataFrame(rows, "doc_id long, text string"), NOTICES).collect()
        if r.template is not None
    }
    sets = [set(_words(t.text)) for t in NOTICES]
    step = max(len(_words(t.text)) for t in NOTICES)
    expected = set()
    for doc_id, text in rows:
        words = _words(text)
        for start in range(0, len(words), step):
            block = set(words[start : start + 2 * step])
            for number, template in enumerate(sets):
                share = len(block & template) / len(template)
                if share >= 0.8:
                    expected.add((doc_id, start, number, round(share, 9)))
    assert got == expected and len({t for _, _, t, _ in got}) == len(NOTICES)


def test_an_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, word string, template int, row int"
    assert label_licenses(spark.createDataFrame([], schema)).collect() == []
    one = label_licenses(spark.createDataFrame([(1, "Apache License", "w", 1, 2)], schema)).first()
    assert (one.n_base, one.labels, one.score) == (1, "apache", 1.0)

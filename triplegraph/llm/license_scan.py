"""Licence notices in texts, found by an exact set-similarity join.

A template is a phrase or the wording of a notice.  A text is divided into
overlapping blocks of words, so that every passage as long as a template lies
whole in one block, and a block matches when it holds at least a given share of
the template's distinct words.  Words are ordered by how many texts hold them,
rarest first, over the whole corpus.  Three filters follow from that order, and
none of them loses a match:

- prefix: a match shares one of the template's rarest words, so only texts with
  such a word are divided into blocks at all;
- length: a block with too few words of templates can't reach the share;
- position: what two ordered lists can still share after their first common
  word is bounded by what is left of the shorter one.

A phrase must also stand in the block word by word; the result holds each of
its places once.  All of it is made of column functions and one join with the
templates, which are few and therefore broadcast.

Defined cases: a null text counts as an empty one, without words; a missing or
repeated id is kept, each row for itself; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "\u212a"


class Template(NamedTuple):
    """A wording to look for.

    ``percent`` of its distinct words must stand in one block; a ``phrase`` must
    stand there word by word.
    """

    label: str
    text: str
    percent: int = 80
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", 100, True),
    Template("apache", "apache license", 100, True),
    Template("gpl", "general public license", 100, True),
)

# Opening sentences of the notices that these licences ask to be kept.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. Unless required by applicable law or agreed to "
        "in writing, software distributed under the License is distributed on an AS IS BASIS, without warranties or "
        "conditions of any kind, either express or implied",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one",
    ),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and all beyond ASCII.

    Compared with words in lower-case ASCII letters, they are equal exactly if
    they are after lower-casing A-Z: the Kelvin sign, the one other character
    that would become an ASCII letter alone, is taken out of its way.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("¤")))
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def _words(template: Template) -> list[str]:
    """The words of a template, which is written in ASCII."""
    return "".join(c if c.isalnum() else " " for c in template.text.lower()).split()


def _literal(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def rarest_first(documents: DataFrame, templates: Sequence[Template]) -> list[str]:
    """The distinct words of the templates by the number of texts that hold them.

    Only one count per word of a template reaches the driver.
    """
    words = sorted({w for t in templates for w in _words(t)})
    held = documents.select(F.explode(F.array_intersect(_literal(words), words_of(F.col("text")))).alias("word"))
    texts = {row.word: row.texts for row in held.groupBy("word").agg(F.count(F.lit(1)).alias("texts")).collect()}
    return sorted(words, key=lambda w: (texts.get(w, 0), w))


def _needed(template: Template, distinct: int) -> int:
    return -(-template.percent * distinct // 100)


def _template_index(spark: SparkSession, templates: Sequence[Template], order: list[str]) -> DataFrame:
    """One row per template and word of its prefix: the words that a match can't all lack."""
    entries = []
    for number, template in enumerate(templates):
        words = _words(template)
        ordered = sorted(set(words), key=order.index)
        needed = _needed(template, len(ordered))
        for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
            entries.append(
                F.struct(
                    F.lit(word).alias("word"),
                    F.lit(place).alias("place"),
                    F.lit(number).alias("template"),
                    F.lit(template.label).alias("label"),
                    F.lit(template.phrase).alias("phrase"),
                    F.lit(needed).alias("needed"),
                    _literal(words).alias("wording"),
                    _literal(ordered).alias("ordered"),
                )
            )
    return spark.range(1).select(F.inline(F.array(*entries)))


def find_templates(documents: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Every block of ``documents`` (doc_id, text) that matches a template.

    Columns: row (a number for each row), doc_id, n_words, template (its
    position in ``templates``), label, phrase, first_word (where the block
    begins), share (of the template's distinct words), places (where the phrase
    begins, words from 0; null for a notice).  Each row of ``documents`` has at
    least one row; where nothing matches, the columns from template on are null.
    """
    order = rarest_first(documents, templates)
    index = _template_index(documents.sparkSession, templates, order)
    step = max(len(_words(t)) for t in templates)
    prefixes = {
        word for t in templates for ordered in [sorted(set(_words(t)), key=order.index)]
        for word in ordered[: len(ordered) - _needed(t, len(ordered)) + 1]
    }

    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words")
    ).select("row", "doc_id", "words", F.size("words").cast("long").alias("n_words"))
    # A text without any word of a prefix has no blocks; it keeps one row without one.
    starts = F.when(F.arrays_overlap("words", _literal(sorted(prefixes))), F.sequence(F.lit(0), F.size("words") - 1, F.lit(step)))
    cut = F.transform(starts, lambda start: F.struct(start.alias("start"), F.slice("words", start + 1, F.lit(2 * step)).alias("block")))
    blocks = texts.select("row", "doc_id", "n_words", F.explode_outer(cut).alias("cut")).select("row", "doc_id", "n_words", "cut.*")
    # The intersection keeps the order of its first list, so these words are in the global order.
    known = blocks.withColumn("known", F.array_intersect(_literal(order), F.col("block")))
    rare = F.filter("known", lambda word: word.isin(sorted(prefixes)))
    meeting = known.select("*", F.explode_outer(rare).alias("word")).join(F.broadcast(index), "word", "left")

    common = F.array_intersect("known", "ordered")
    position = F.array_position("known", F.col("word")) - 1
    matches = (
        (F.size("known") >= F.col("needed"))
        & (F.least(F.size("ordered") - F.col("place"), F.size("known") - position) >= F.col("needed"))
        & (F.size(common) >= F.col("needed"))
        # Of several common words the first one stands for the pair.
        & (F.get(common, 0) == F.col("word"))
    )
    # A place belongs to the block in whose first half it begins.
    places = F.when(
        F.col("phrase"),
        F.transform(
            F.filter(
                F.sequence(F.lit(1), F.least(F.lit(step), F.size("block"))),
                lambda i: F.slice("block", i, F.size("wording")) == F.col("wording"),
            ),
            lambda i: i + F.col("start") - 1,
        ),
    )
    confirmed = meeting.select(
        "row", "doc_id", "n_words", "start", "template", "label", "phrase",
        F.coalesce(matches, F.lit(False)).alias("match"),
        (F.size(common) / F.size("ordered")).alias("share"),
        F.when(matches, places).alias("places"),
    )
    found = F.col("match") & (~F.col("phrase") | (F.size("places") > 0))
    first = F.coalesce("start", F.lit(0)) == 0
    kept = confirmed.withColumn("match", found).where(F.col("match") | first)
    return kept.select(
        "row", "doc_id", "n_words",
        *[F.when(F.col("match"), F.col(c)).alias(c) for c in ("template", "label", "phrase")],
        F.when(F.col("match"), F.col("start")).alias("first_word"),
        *[F.when(F.col("match"), F.col(c)).alias(c) for c in ("share", "places")],
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def label_licenses(documents: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """The licences that each row of ``documents`` (doc_id, text) names or carries.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last of them, null without any), base_labels (of
    phrases), labels (of phrases and notices), score (the largest share of a
    template's words that was found; 0 without a match).
    """
    per_text = find_templates(documents, templates).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.size("places")), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
    return per_text.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        _joined(F.col("base")).alias("base_labels"), _joined(F.col("all")).alias("labels"), "score",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences found in its text."""
    return label_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

"""From raw documents to token sequences, in five stages.

Each stage takes all documents that the one before it kept, as a Parquet table,
and all but the last return documents with the same columns:

1. quality: texts that the classifier rejects go;
2. exact copies: one document of each group of equal texts stays;
3. near copies: one document of each group of similar texts stays;
4. mixing: sources are thinned out or repeated until they have their share;
5. tokens: every document becomes a sequence of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplegraph.llm.bpe_automaton import encode_documents
from triplegraph.llm.exact_copies import drop_copies
from triplegraph.llm.frames import read_table
from triplegraph.llm.mixing import take_mix
from triplegraph.llm.near_copies import drop_near_copies
from triplegraph.llm.quality import keep_good_texts
from triplegraph.session import temporary_tables, work_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return take_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a tables folder.

    The table of every stage stays; what a stage writes on the way goes with it.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs

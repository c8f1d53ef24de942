"""Documents for a search index in which linked entities have their names.

A statement links to another entity by its IRI, which nobody searches for.  These
documents hold the entity's names instead, so a search for a person's name also
finds the works that refer to that person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplegraph.functions.terms import local_name
from triplegraph.session import written

NAME_PROPERTY = "name"

# Texts per document before a subject's texts go on in another one.
MAX_TEXTS = 10_000

DOCUMENTS_SCHEMA = "doc_id string, id string, properties map<string, array<string>>"


def search_texts(triples: DataFrame, name_property: str = NAME_PROPERTY) -> DataFrame:
    """What each subject can be found by: distinct (id, property, text).

    A literal gives its value and an IRI all names of what it denotes, in any
    language, or itself if that has none; a blank node gives nothing.  ``triples``
    is read three times, so it should be a stored table.
    """
    described = triples.select(F.col("subject").alias("id"), local_name(F.col("predicate")).alias("property"), "uri", "value")
    literals = described.where("value IS NOT NULL").select("id", "property", F.col("value").alias("text"))
    names = described.where((F.col("property") == name_property) & F.col("value").isNotNull()).select(
        F.col("id").alias("uri"), F.col("value").alias("name")
    )
    # Both sides are shuffled once more for the join, which lets adaptive
    # execution split the links to an entity that everything refers to.
    links = described.where("uri IS NOT NULL").select("id", "property", "uri").distinct()
    named = links.join(names.distinct(), "uri", "left").select("id", "property", F.coalesce("name", "uri").alias("text"))
    return literals.union(named).distinct()


def search_documents(texts: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """``texts`` (id, property, text; distinct) as documents, most subjects in one.

    A subject with more than ``max_texts`` texts has its texts dealt to several
    documents by a hash, and what a full one can't take goes on in a further one, so
    none holds more.  ``doc_id`` is ``id#part`` and follows from the texts alone:
    writing the same texts again gives the same documents.
    """
    sizes = texts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_texts)
    # Dealt to twice as many as needed, a document is seldom filled.
    hubs = written(sizes.select("id", F.ceil(2 * F.col("n") / max_texts).alias("parts")), "hub-texts")
    single = texts.join(hubs, "id", "left_anti").withColumn("part", F.lit(0).cast("long"))
    place = F.row_number().over(Window.partitionBy("id", "dealt").orderBy("property", "text")) - 1
    dealt = (
        texts.join(hubs, "id")
        .withColumn("dealt", F.pmod(F.xxhash64("property", "text"), F.col("parts")))
        .withColumn("part", F.col("dealt") + F.col("parts") * F.floor(place / max_texts))
        .select("id", "property", "text", "part")
    )
    per_property = single.unionByName(dealt).repartition("id", "part").groupBy("id", "part", "property").agg(
        F.array_sort(F.collect_list("text")).alias("texts")
    )
    return per_property.groupBy("id", "part").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("property", "texts")))).alias("properties")
    ).select(F.concat("id", F.lit("#"), F.col("part").cast("string")).alias("doc_id"), "id", "properties")


def write_search_documents(documents: DataFrame, target: str, fmt: str = "json", options: dict[str, str] | None = None) -> None:
    """Write documents in place of those that ``target`` holds.

    For a search-index connector, pass its format and options, and map its
    document id to ``doc_id``.
    """
    documents.write.format(fmt).options(**(options or {})).mode("overwrite").save(target)


def read_search_texts(spark: SparkSession, path: str) -> DataFrame:
    """The texts of written documents: id, property, text."""
    entries = spark.read.schema(DOCUMENTS_SCHEMA).json(path).select("id", F.explode("properties").alias("property", "texts"))
    return entries.select("id", "property", F.explode("texts").alias("text"))

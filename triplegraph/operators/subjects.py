"""Per-subject views: the vertex table of grouped properties and its relatives.

The vertex table maps each predicate local name to all objects of a subject.
A subject with more than ``max_objects_per_row`` statements (a hub such as a
collection with millions of members) is stored as several fragment rows, none
of which holds more objects than that; every other subject is one row with
``part = 0``.  Fragments follow from the statements alone, so a rebuild writes
identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplegraph.functions.terms import local_name, object_struct
from triplegraph.model import OBJECT_COLUMNS, TRIPLE_COLUMNS
from triplegraph.session import written

# Objects per stored vertex row before a hub subject is split into fragments.
DEFAULT_MAX_OBJECTS_PER_ROW = 100_000

# Fragments are planned this full, as a hash fills them unevenly.
_FILL = 0.8
# Equal statements are told apart in blocks of this many.
_BLOCK = 10_000


def with_property(triples: DataFrame) -> DataFrame:
    """Add ``property``, the predicate's local name ('#' does not split)."""
    return triples.withColumn("property", local_name(F.col("predicate")))


def _numbered(statements: DataFrame) -> DataFrame:
    """One row per copy of each statement, of which there are ``n``."""
    blocks = F.sequence(F.lit(0), F.floor((F.col("n") - 1) / _BLOCK))
    copies = F.sequence(F.lit(0), F.least(F.lit(_BLOCK), F.col("n") - F.col("block") * _BLOCK) - 1)
    return statements.withColumn("block", F.explode(blocks)).withColumn("copy", F.explode(copies))


def _fragments(triples: DataFrame, max_objects_per_row: int) -> DataFrame:
    """``triples`` with ``part``: 0 unless the subject is a hub.

    A hash deals a hub's statements to its parts, equal ones too.  A part that
    gets more than its share goes on in another one.
    """
    sizes = triples.groupBy("subject").agg(F.count("*").alias("n"))
    # At most rows / max_objects_per_row; adaptive execution broadcasts them
    # when their measured size allows, else shuffles.
    hubs = written(
        sizes.where(F.col("n") > max_objects_per_row).select(
            "subject", F.ceil(F.col("n") / (_FILL * max_objects_per_row)).alias("n_parts")
        ),
        "hub-subjects",
    )
    single = triples.join(hubs, "subject", "left_anti").select(*TRIPLE_COLUMNS, F.lit(0).alias("part"))
    copies = _numbered(triples.join(hubs, "subject").groupBy(*TRIPLE_COLUMNS, "n_parts").agg(F.count("*").alias("n")))
    content = ["predicate", *OBJECT_COLUMNS, "block", "copy"]
    dealt = copies.withColumn("part", F.pmod(F.xxhash64(*content), F.col("n_parts")))
    place = F.row_number().over(Window.partitionBy("subject", "part").orderBy(*content)) - 1
    part = F.col("part") + F.col("n_parts") * F.floor(place / max_objects_per_row)
    return single.unionByName(dealt.select(*TRIPLE_COLUMNS, part.cast("int").alias("part")))


def group_subjects(triples: DataFrame, max_objects_per_row: int = DEFAULT_MAX_OBJECTS_PER_ROW) -> DataFrame:
    """Vertex table ``(id, part, properties map<string, array<OBJECT>>)``.

    Duplicates stay; each array is sorted (literals before IRIs) so results
    repeat.  Rows are hash-partitioned by (subject, part) and both aggregations
    run inside that exchange.  ``triples`` is read several times, so it should
    be a stored table.
    """
    keyed = with_property(_fragments(triples, max_objects_per_row)).select(
        "subject",
        "part",
        "property",
        object_struct(*[F.col(c) for c in OBJECT_COLUMNS]).alias("object"),
    )
    per_property = keyed.repartition("subject", "part").groupBy("subject", "part", "property").agg(
        F.array_sort(F.collect_list("object")).alias("objects")
    )
    return per_property.groupBy("subject", "part").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("property", "objects")))).alias(
            "properties"
        )
    ).select(F.col("subject").alias("id"), "part", "properties")


def explode_vertices(vertices: DataFrame) -> DataFrame:
    """One row per stored object: id, property, uri, value, datatype, lang."""
    entries = vertices.select("id", F.explode("properties").alias("property", "objects"))
    return entries.select("id", "property", F.explode("objects").alias("o")).select(
        "id",
        "property",
        F.col("o.uri").alias("uri"),
        F.col("o.literal.value").alias("value"),
        F.col("o.literal.datatype").alias("datatype"),
        F.col("o.literal.lang").alias("lang"),
    )


def named_subjects(triples: DataFrame) -> DataFrame:
    """Distinct subjects that are not blank nodes."""
    return triples.where(~F.col("subject").startswith("_:")).select("subject").distinct()


def subject_statements(triples: DataFrame, wanted: DataFrame) -> DataFrame:
    """All triples of the subjects listed in ``wanted`` (a ``subject`` column)."""
    return triples.join(wanted.select("subject"), "subject", "left_semi")


def subject_sizes(triples: DataFrame) -> DataFrame:
    """Statements per subject, duplicates counted."""
    return triples.groupBy("subject").agg(F.count("*").alias("n_statements"))


def fragment_sizes(vertices: DataFrame, max_objects_per_row: int) -> DataFrame:
    """How the hubs of a vertex table are stored: one row per hub with its
    objects, its fragments and their sizes, largest first."""
    objects = F.aggregate(F.map_values("properties"), F.lit(0).cast("bigint"), lambda n, found: n + F.size(found))
    return (
        vertices.select("id", objects.alias("n"))
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_objects"),
            F.count("*").alias("n_fragments"),
            F.sort_array(F.collect_list("n"), asc=False).alias("fragment_objects"),
        )
        .where(F.col("n_objects") > max_objects_per_row)
    )

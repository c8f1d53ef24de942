"""Identifier enrichment: match input subjects to external entities by local
name and copy the entities' facts onto them.

All steps are joins and aggregates.  Both sides are reduced to distinct keys
before the matching join, and no side is forced to broadcast: external dumps
can be as large as the input, so adaptive execution picks the join from
measured sizes and splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplegraph.functions.terms import classify_value, local_name, namespace
from triplegraph.model import TRIPLE_COLUMNS
from triplegraph.operators.components import connected_components
from triplegraph.session import written

Enrichment = Callable[[DataFrame], DataFrame]


def classify_values(
    rows: DataFrame, subject: str = "item", predicate: str = "property", value: str = "value"
) -> DataFrame:
    """Type (subject, predicate, value) text rows as triples.

    Rows with a null subject or predicate are dropped; a value starting with
    lower-case 'http' is an IRI, anything else (null included) a string literal.
    """
    return rows.where(F.col(subject).isNotNull() & F.col(predicate).isNotNull()).select(
        F.col(subject).alias("subject"),
        F.col(predicate).alias("predicate"),
        *classify_value(F.col(value)),
    )


def literal_triples(triples: DataFrame) -> DataFrame:
    """Triples whose object is a literal (datatype set, value possibly null)."""
    return triples.where(F.col("datatype").isNotNull()).select(
        "subject", "predicate", "value", "datatype", "lang"
    )


def subject_local_names(triples: DataFrame) -> DataFrame:
    """Distinct subjects with their identifier join key, the text after the last '/'."""
    return triples.select("subject").distinct().select("subject", local_name(F.col("subject")).alias("local_name"))


def match_entities(triples: DataFrame, external: DataFrame) -> DataFrame:
    """Distinct (external_subject, subject) pairs: some literal value of the
    external entity, under any predicate, equals the subject's local name exactly."""
    identifiers = (
        literal_triples(external)
        .where(F.col("value").isNotNull())
        .select(F.col("subject").alias("external_subject"), F.col("value").alias("local_name"))
        .distinct()
    )
    names = subject_local_names(triples)
    # Each side is distinct and a subject has one local name, so pairs come out distinct.
    return identifiers.join(names, "local_name").select("external_subject", "subject")


def rewrite_subjects(external: DataFrame, matches: DataFrame) -> DataFrame:
    """Every triple of a matched external entity, re-issued with the input subject."""
    facts = external.withColumnRenamed("subject", "external_subject")
    return facts.join(matches, "external_subject").select(*TRIPLE_COLUMNS)


def enrich_by_identifier(triples: DataFrame, external: DataFrame) -> DataFrame:
    """Only the new triples that identifier matching adds to ``triples``."""
    return rewrite_subjects(external, match_entities(triples, external))


def identifier_enrichment(external: DataFrame) -> Enrichment:
    """An enrichment step over a fixed external triple table."""
    return lambda triples: enrich_by_identifier(triples, external)


def apply_enrichments(triples: DataFrame, enrichments: Iterable[Enrichment]) -> DataFrame:
    """Append each enrichment's output in order; each one sees what earlier ones added.

    What a step reads is written once, as it is read again by all later ones."""

    def append(acc: DataFrame, step: Enrichment) -> DataFrame:
        acc = written(acc, "enriched-triples")
        return acc.unionByName(step(acc))

    return reduce(append, enrichments, triples)


def enrichment_coverage(triples: DataFrame, external: DataFrame) -> DataFrame:
    """Per subject namespace: subjects, matched subjects, distinct items, new triples."""
    ns = namespace(F.col("subject"))
    subjects = triples.select("subject").distinct().groupBy(ns.alias("namespace")).agg(
        F.count("*").alias("n_subjects")
    )
    pairs = match_entities(triples, external).withColumn("namespace", ns)
    matched = pairs.groupBy("namespace").agg(
        F.count_distinct("subject").alias("n_matched"),
        F.count_distinct("external_subject").alias("n_items"),
    )
    new = rewrite_subjects(external, pairs.drop("namespace")).groupBy(ns.alias("namespace")).agg(
        F.count("*").alias("n_new_triples")
    )
    return (
        subjects.join(matched, "namespace", "left")
        .join(new, "namespace", "left")
        .select(
            "namespace",
            "n_subjects",
            F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
            F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
            F.coalesce("n_new_triples", F.lit(0)).cast("bigint").alias("n_new_triples"),
        )
    )


def ambiguous_matches(matches: DataFrame) -> DataFrame:
    """Pairs whose item matches several subjects or whose subject several items."""
    per_item = matches.groupBy("external_subject").agg(F.count("*").alias("n_subjects"))
    per_subject = matches.groupBy("subject").agg(F.count("*").alias("n_items"))
    return (
        matches.join(per_item, "external_subject")
        .join(per_subject, "subject")
        .where((F.col("n_subjects") > 1) | (F.col("n_items") > 1))
        .select("external_subject", "subject", "n_subjects", "n_items")
    )


# Letters that simple case folding maps elsewhere than to their lower case
# (final sigma, long s, Greek and Cyrillic variants), and what they fold to.
_VARIANTS = "µſͅςϐϑϕϖϰϱϵᲀᲁᲂᲃᲄᲅᲆᲇᲈẛι"
_FOLDED = "μsισβθφπκρεвдосттъѣꙋṡι"


def _fold_case(text):
    # Lower-casing a whole word may end it in a final sigma, so variants go last.
    return F.translate(F.lower(text), _VARIANTS, _FOLDED)


def _fold(text):
    return _fold_case(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def unmatched_identifiers(triples: DataFrame, external_rows: DataFrame, identifier_property: str) -> DataFrame:
    """Distinct (item, value) identifiers of one property that match no local name
    exactly, with ``near_match`` when trimming and case folding would match."""
    ids = (
        external_rows.where(
            (F.col("property") == identifier_property)
            & F.col("item").isNotNull()
            & F.col("value").isNotNull()
            & ~F.col("value").startswith("http")
        )
        .select("item", "value")
        .distinct()
    )
    names = subject_local_names(triples).select("local_name").distinct()
    unmatched = ids.join(names, ids.value == names.local_name, "left_anti")
    folded = names.select(_fold_case(F.col("local_name")).alias("folded")).distinct().withColumn("near_match", F.lit(True))
    return unmatched.join(folded, _fold(unmatched.value) == folded.folded, "left").select(
        "item", "value", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def enriched_property_counts(new_triples: DataFrame) -> DataFrame:
    """Per predicate of the added triples: rows, distinct subjects, IRI objects."""
    per_subject = new_triples.groupBy("predicate", "subject").agg(
        F.count("*").alias("n"), F.count("uri").alias("n_iri")
    )
    return per_subject.groupBy("predicate").agg(
        F.sum("n").alias("n_triples"),
        F.count("*").alias("n_subjects"),
        F.sum("n_iri").alias("n_iri"),
    )


def canonical_names(triples: DataFrame, matches: DataFrame) -> DataFrame:
    """Per IRI that ``matches`` pairs (external_subject, subject): the name of its entity.

    Pairs carry over through any chain.  Columns: id and canonical, the
    smallest IRI of the entity that is a subject of ``triples``.
    """
    links = matches.select(F.col("external_subject").alias("a"), F.col("subject").alias("b"))
    members = written(connected_components(links), "same-entities")
    described = triples.select(F.col("subject").alias("id")).distinct()
    names = members.join(described, "id", "left_semi").groupBy("component").agg(F.min("id").alias("canonical"))
    return members.join(names, "component").select("id", "canonical")


def apply_corrections(triples: DataFrame, uploads: DataFrame) -> DataFrame:
    """``triples`` after uploads that correct them.

    ``uploads`` has the triple columns and, of the upload each triple is from, path
    and modified_at.  Where uploads state anything under a subject's property, only
    what the latest of them states there holds; of equally late ones, that with the
    greatest path.  All other triples stay as they are.
    """
    pair = ["subject", "predicate"]
    upload = F.struct("modified_at", "path")
    uploads = written(uploads.select("modified_at", "path", *TRIPLE_COLUMNS).distinct(), "upload-triples")
    # Written, so that the statements of a hub subject can be split over tasks.
    latest = written(uploads.groupBy(*pair).agg(F.max(upload).alias("latest")), "corrected-properties")
    holding = uploads.join(latest, pair).where(upload == F.col("latest"))
    return triples.select(*TRIPLE_COLUMNS).join(latest.select(*pair), pair, "left_anti").select(*TRIPLE_COLUMNS).unionByName(
        holding.select(*TRIPLE_COLUMNS)
    )


def merge_same_entities(triples: DataFrame, matches: DataFrame) -> DataFrame:
    """``triples`` with every IRI of a matched entity replaced by its canonical one."""
    triples = written(triples, "triples")
    names = written(canonical_names(triples, matches), "canonical-names")
    objects = names.select(F.col("id").alias("uri"), F.col("canonical").alias("object_name"))
    subjects = names.select(F.col("id").alias("subject"), F.col("canonical").alias("subject_name"))
    # Literals have no object to look up, so they stay out of that join.
    links = triples.where("uri IS NOT NULL").join(objects, "uri", "left").withColumn("uri", F.coalesce("object_name", "uri"))
    renamed = links.select(*TRIPLE_COLUMNS).unionByName(triples.where("uri IS NULL"))
    return renamed.join(subjects, "subject", "left").withColumn("subject", F.coalesce("subject_name", "subject")).select(*TRIPLE_COLUMNS)

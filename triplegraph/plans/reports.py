"""Reports over one tables folder, each returning flat columns.

Each function takes ``(spark, tables_dir)``, reads the tables it needs with
fixed schemas and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.model import TRIPLE_COLUMNS
from triplegraph.operators import enrich, graph, inference, patterns, profile, schema, sketches, subjects
from triplegraph.plans.tables import (
    BLANK_NODE_IRIS,
    FRIENDS_OF_CREATORS,
    IDENTIFIER_PROPERTY,
    VOCABULARY_RULES,
    dump_lines,
    dump_triples,
    external_rows,
    external_triples,
)
from triplegraph.session import work_path, written
from triplegraph.sources import ntriples

# Triple columns that edge and subject reports read.  A report reads only
# the columns it uses, so removing copied dump lines shuffles only those.
EDGE_COLUMNS = ("subject", "predicate", "uri")
SUBJECT_COLUMNS = ("subject",)

# --- the dump itself -------------------------------------------------------


def read_ntriples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed triples of the dump with their source positions."""
    return ntriples.read_ntriples(dump_lines(spark, tables_dir))


def keep_blank_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump with what it says about blank nodes, each under an IRI of its own."""
    return ntriples.read_with_blank_nodes(dump_lines(spark, tables_dir), BLANK_NODE_IRIS)


def split_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines split into subject, predicate and raw object token."""
    return ntriples.split_statements(dump_lines(spark, tables_dir))


def validate_ntriples_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines read, parsed, ignored and bad, and arrival window."""
    return ntriples.validate_files(dump_lines(spark, tables_dir))


def named_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank subjects."""
    return subjects.named_subjects(dump_triples(spark, tables_dir, SUBJECT_COLUMNS, copies=False))


def subject_local_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subjects with their identifier join key."""
    return enrich.subject_local_names(dump_triples(spark, tables_dir, SUBJECT_COLUMNS, copies=False))


def subject_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One type IRI (the smallest) or null per subject."""
    return schema.subject_types(dump_triples(spark, tables_dir, EDGE_COLUMNS, copies=False))


def property_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (subject, property): whether any value is a literal."""
    return schema.property_kinds(dump_triples(spark, tables_dir, ("subject", "predicate", "datatype"), copies=False))


def subject_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal-only view of each subject, one row per literal."""
    return schema.subject_literals(dump_triples(spark, tables_dir))


def extract_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (type, property): whether subjects of the type hold literals under it."""
    t = dump_triples(spark, tables_dir, ("subject", "predicate", "uri", "datatype"), copies=False)
    return schema.extract_schema(written(t, "typed-triples"))


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects per inferred type, untyped included."""
    return schema.type_counts(dump_triples(spark, tables_dir, EDGE_COLUMNS, copies=False))


def predicate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per predicate: uses, subjects and object kinds."""
    return profile.predicate_usage(dump_triples(spark, tables_dir, ("subject", "predicate", "uri", "datatype")))


def literal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literals per predicate, language and datatype."""
    return profile.literal_profile(dump_triples(spark, tables_dir, ("predicate", "value", "datatype", "lang")))


def duplicate_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements occurring more than once."""
    return profile.duplicate_statements(dump_triples(spark, tables_dir))


def largest_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 subjects by statements."""
    return profile.largest_subjects(dump_triples(spark, tables_dir, SUBJECT_COLUMNS), 20)


def local_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property names shared by predicates of different namespaces."""
    return profile.local_name_collisions(dump_triples(spark, tables_dir, ("predicate",), copies=False))


def shared_local_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local names carried by several subjects."""
    return profile.shared_local_names(dump_triples(spark, tables_dir, SUBJECT_COLUMNS, copies=False))


def infer_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that the vocabulary implies and the dump leaves out."""
    return inference.infer_statements(dump_triples(spark, tables_dir, copies=False), VOCABULARY_RULES)


def match_graph_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works by a person who knows someone, with that someone's names."""
    asked = {predicate for _, predicate, _ in FRIENDS_OF_CREATORS}
    t = written(dump_triples(spark, tables_dir, copies=False).where(F.col("predicate").isin(asked)), "asked-triples")
    return patterns.match_patterns(t, FRIENDS_OF_CREATORS).where("name.uri IS NULL").select(
        "work", "person", "friend", F.col("name.value").alias("name"),
        F.col("name.datatype").alias("name_datatype"), F.col("name.lang").alias("name_lang"),
    )


# --- edges and ranks -------------------------------------------------------


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per IRI-valued triple."""
    return graph.graph_edges(dump_triples(spark, tables_dir, EDGE_COLUMNS))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming edges per target."""
    return graph.in_degrees(graph.graph_edges(dump_triples(spark, tables_dir, EDGE_COLUMNS)))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing edges per subject."""
    return graph.out_degrees(graph.graph_edges(dump_triples(spark, tables_dir, EDGE_COLUMNS)))


def type_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges per type of their source, predicate and type of their target."""
    t = written(dump_triples(spark, tables_dir, EDGE_COLUMNS), "edge-triples")
    return schema.type_links(t, graph.graph_edges(t))


def most_referenced_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most referenced targets, ranked."""
    return graph.top_by(in_degrees(spark, tables_dir), "in_degree", "id", 100).select(
        "rank", "id", "in_degree"
    )


def entry_most_referenced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most referenced targets, ranked."""
    return graph.top_by(in_degrees(spark, tables_dir), "in_degree", "id", 10).select(
        "rank", "id", "in_degree"
    )


def _dump_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = written(dump_triples(spark, tables_dir, EDGE_COLUMNS), "edge-triples")
    return t.select(F.col("subject").alias("id")).distinct(), graph.graph_edges(t)


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that are not subjects, with edge and label counts."""
    ids, edges = _dump_graph(spark, tables_dir)
    return graph.dangling_edges(edges, ids)


def separate_subgraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parts of the dump's graph that no link connects with each other."""
    ids, edges = _dump_graph(spark, tables_dir)
    return graph.separate_subgraphs(edges, ids)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two PageRank steps with reset 0.01 over the dump's graph."""
    ids, edges = _dump_graph(spark, tables_dir)
    ranked = graph.pagerank(graph.Graph(ids, edges), 0.01, 2)
    return ranked.vertices.select("id", "pagerank")


def pagerank_edge_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges between vertices with weight 1 / out-degree."""
    ids, edges = _dump_graph(spark, tables_dir)
    return graph.pagerank_edge_weights(edges, ids).select("src", "dst", "entity", "weight")


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank with reset 0.15 run to its fixed point."""
    ids, edges = _dump_graph(spark, tables_dir)
    work = work_path(spark, "pagerank")
    return graph.pagerank_until_converged(graph.Graph(ids, edges), 0.15, work, tolerance=1e-6)


# --- sketches --------------------------------------------------------------


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_counts(dump_triples(spark, tables_dir, EDGE_COLUMNS, copies=False))


def approx_distinct_objects_per_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_objects_per_predicate(dump_triples(spark, tables_dir, copies=False))


def approx_top_referenced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_referenced(graph.graph_edges(dump_triples(spark, tables_dir, EDGE_COLUMNS)), 20)


# --- enrichment ------------------------------------------------------------


def classify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The external dump typed as triples."""
    return external_triples(spark, tables_dir)


def literal_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External triples with a literal object."""
    return enrich.literal_triples(external_triples(spark, tables_dir))


def match_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (external_subject, subject) identifier matches."""
    return enrich.match_entities(dump_triples(spark, tables_dir, SUBJECT_COLUMNS, copies=False), external_triples(spark, tables_dir))


def enrich_by_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triples identifier enrichment adds."""
    return enrich.enrich_by_identifier(dump_triples(spark, tables_dir, SUBJECT_COLUMNS, copies=False), external_triples(spark, tables_dir))


def apply_enrichments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump with identifier enrichment applied twice, as distinct triples with counts."""
    step = enrich.identifier_enrichment(external_triples(spark, tables_dir))
    enriched = enrich.apply_enrichments(dump_triples(spark, tables_dir), [step, step])
    return enriched.groupBy(*TRIPLE_COLUMNS).agg(F.count("*").alias("n"))


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrichment_coverage(dump_triples(spark, tables_dir, SUBJECT_COLUMNS, copies=False), external_triples(spark, tables_dir))


def ambiguous_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.ambiguous_matches(match_entities(spark, tables_dir))


def unmatched_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.unmatched_identifiers(
        dump_triples(spark, tables_dir, SUBJECT_COLUMNS, copies=False), external_rows(spark, tables_dir), IDENTIFIER_PROPERTY
    )


def matched_subject_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dump statements of subjects the external dump matched."""
    t = dump_triples(spark, tables_dir)
    matched = enrich.match_entities(t, external_triples(spark, tables_dir)).select("subject")
    return subjects.subject_statements(t, matched)


def enriched_property_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enriched_property_counts(enrich_by_identifier(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    step = enrich.identifier_enrichment(external_triples(spark, tables_dir))
    return enrich.apply_enrichments(dump_triples(spark, tables_dir), [step])


def enriched_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type schema of the dump after identifier enrichment."""
    return schema.extract_schema(_enriched(spark, tables_dir))


def _enriched_edge_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge columns of the dump and of the facts that identifiers add, written once."""
    step = enrich.identifier_enrichment(external_triples(spark, tables_dir))
    enriched = enrich.apply_enrichments(dump_triples(spark, tables_dir, EDGE_COLUMNS), [lambda t: step(t).select(*EDGE_COLUMNS)])
    return written(enriched, "enriched-triples")


def enriched_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two PageRank steps with reset 0.01 after enrichment, where every link's target takes part."""
    enriched = _enriched_edge_triples(spark, tables_dir)
    edges = graph.graph_edges(enriched)
    ids = enriched.select(F.col("subject").alias("id")).union(edges.select("dst")).distinct()
    return graph.pagerank(graph.Graph(written(ids, "vertex-ids"), edges), 0.01, 2).vertices.select("id", "pagerank")


def merge_same_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump with all IRIs of an entity, as identifiers tie them together, made one."""
    return enrich.merge_same_entities(dump_triples(spark, tables_dir), match_entities(spark, tables_dir))


def build_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex of the enriched graph: statements, out-degree and in-degree.

    The enriched triples are written once; statements and out-degree come from
    one aggregate over them, in-degree from another.
    """
    enriched = _enriched_edge_triples(spark, tables_dir)
    described = enriched.groupBy(F.col("subject").alias("id")).agg(
        F.count("*").alias("n_statements"), F.count("uri").alias("out_degree")
    )
    return described.join(graph.in_degrees(graph.graph_edges(enriched)), "id", "left").select(
        "id", "n_statements", "out_degree", F.coalesce("in_degree", F.lit(0)).alias("in_degree")
    )


def predict_subject_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proposed type for each untyped subject of the dump."""
    from triplegraph.operators.type_prediction import predict_types

    return predict_types(dump_triples(spark, tables_dir))

"""Data quality checks on the inputs: nulls, duplicates, frequencies and inconsistencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from protkin.functions.domains import domain_list, domain_set
from protkin.functions.text import is_not_blank, empty_array_if_null
from protkin.operators.graph.model import Graph
from protkin.operators.proteins import deduplicate_entries, domain_sets_from_hits


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute the row count, null count and null fraction of every column in a single scan."""
    non_null_counts = [
        struct(lit(name).alias("column_name"), count(df[name]).alias("filled"))
        for name in df.columns
    ]
    return (
        df.agg(count("*").alias("total_rows"), array(*non_null_counts).alias("counts"))
        .selectExpr("total_rows", "inline(counts)")
        .selectExpr("column_name", "total_rows", "total_rows - filled AS null_rows")
        .withColumn("null_share", try_divide("null_rows", "total_rows"))
    )


def find_duplicate_domain_lists(entries: DataFrame) -> DataFrame:
    """Return domain lists (in stored order) shared by multiple proteins, with protein counts."""
    return (
        deduplicate_entries(entries.filter("interpro IS NOT NULL"))
        .groupBy(domain_list("interpro").alias("domains"))
        .agg(count("*").alias("proteins"))
        .filter("proteins > 1")
    )


def find_label_conflicts(proteins: DataFrame) -> DataFrame:
    """Return the domain sets whose proteins have two or more distinct labels."""
    return (
        proteins.groupBy(domain_set("domains").alias("domains"), "ec_number")
        .count()
        .groupBy("domains")
        .agg(
            sort_array(collect_list("ec_number")).alias("ec_numbers"),
            F.sum("count").alias("proteins"),
            F.expr("sum(if(ec_number IS NULL, count, 0)) AS unannotated"),
        )
        .filter("size(ec_numbers) > 1 AND size(domains) > 0")
    )


def domain_frequencies(hits: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each domain's distinct hits, proteins and labelled proteins, with its protein share."""
    valid_hits = hits.filter(is_not_blank("domain_id"))
    total_proteins = valid_hits.agg(count_distinct("accession")).scalar()
    labelled_accessions = (
        entries.filter("ec_number IS NOT NULL")
        .selectExpr("accession", "true AS labelled")
        .distinct()
    )
    return (
        valid_hits.distinct()
        .groupBy("accession", "domain_id")
        .count()
        .join(labelled_accessions, "accession", "left")
        .groupBy("domain_id")
        .agg(
            F.sum("count").alias("hits"),
            count("*").alias("proteins"),
            count("labelled").alias("labelled_proteins"),
        )
        .withColumn("protein_share", col("proteins") / total_proteins)
    )


def compare_domain_sources(proteins: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the proteins whose domain set differs between the export and the association rows."""
    export_sets = proteins.select(
        col("protein_id").alias("accession"), domain_set("domains").alias("exported")
    )
    file_sets = domain_sets_from_hits(hits).selectExpr("accession", "domains AS filed")
    export_domains = empty_array_if_null("exported")
    file_domains = empty_array_if_null("filed")
    presence = (
        when(col("filed").isNull(), "export_only")
        .when(col("exported").isNull(), "file_only")
        .otherwise("both")
    )
    return (
        export_sets.join(file_sets, "accession", "full")
        .filter(export_domains != file_domains)
        .select(
            "accession",
            presence.alias("presence"),
            array_except(export_domains, file_domains).alias("only_in_export"),
            array_except(file_domains, export_domains).alias("only_in_file"),
            size(array_intersect(export_domains, file_domains)).alias("shared_domains"),
        )
    )


def unpivot_aggregates(
    df: DataFrame, agg_exprs: dict[str, str], name_col: str, value_col: str
) -> DataFrame:
    """Return one row per named SQL aggregate over ``df``, replacing null results with 0."""
    agg_cols = (
        F.expr(f"coalesce({expr}, 0) AS {alias}") for alias, expr in agg_exprs.items()
    )
    return df.agg(*agg_cols).unpivot([], list(agg_exprs), name_col, value_col)


def graph_audit(graph: Graph) -> DataFrame:
    """Report graph size and anomalies from loads and edits, as a ``row_count`` per ``finding``."""
    endpoints = graph.edges.selectExpr(
        "explode(array(src, dst)) AS protein_id", "true AS linked"
    )
    nodes = graph.nodes.selectExpr(
        "protein_id", "num_domains IS DISTINCT FROM array_size(domains) AS stale"
    ).join(endpoints.distinct(), "protein_id", "full")
    node_aggs = {
        "nodes": "count(stale)",
        "nodes_without_edges": "count_if(linked IS NULL)",
        "nodes_with_stale_domain_count": "count_if(stale)",
        "linked_proteins_without_node": "count_if(stale IS NULL)",
    }
    edge_counts = graph.edges.groupBy("src", "dst").agg(
        F.expr("count(1) AS edges"),
        F.expr("count_if(similarity NOT BETWEEN 0 AND 1) AS invalid"),
    )
    edge_aggs = {
        "edges": "sum(edges)",
        "surplus_parallel_edges": "sum(edges - 1)",
        "self_loops": "sum(if(src = dst, edges, 0))",
        "edges_to_smaller_id": "sum(if(src > dst, edges, 0))",
        "edges_with_invalid_score": "sum(invalid)",
    }
    node_findings = unpivot_aggregates(nodes, node_aggs, "finding", "row_count")
    return node_findings.union(
        unpivot_aggregates(edge_counts, edge_aggs, "finding", "row_count")
    )

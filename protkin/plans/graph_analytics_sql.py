"""DuckDB SQL equivalents of the queries in :mod:`protkin.plans.graph_analytics`."""

from protkin.plans.shared_sql import INNER_EDGES, REQUESTED, build_components_cte

HIGHLY_CONNECTED_NODES = f"""
WITH {INNER_EDGES}
SELECT protein_id, entry_name, count(*) AS connections
FROM inner_edges JOIN graph_nodes ON src = protein_id WHERE similarity > 0.5
GROUP BY ALL HAVING connections >= 3 ORDER BY connections DESC, protein_id"""

RESCORE_STORED_EDGES = """
WITH sets AS (SELECT protein_id, list_distinct(domains) AS domains FROM graph_nodes)
SELECT edge_id, src, dst, similarity AS stored_similarity,
    coalesce(len(list_intersect(a.domains, b.domains))
        / nullif(len(list_distinct(a.domains || b.domains)), 0), 0) AS current_similarity,
    abs(stored_similarity - current_similarity) > 1e-9 AS outdated
FROM graph_edges LEFT JOIN sets a ON src = a.protein_id LEFT JOIN sets b ON dst = b.protein_id"""

TOP_SHARED_DOMAIN_PAIRS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, protein1, protein2))::INT AS place,
    protein1, protein2, count(*)::INT AS shared_domains
FROM (SELECT protein_id AS protein1, unnest(domains) AS domain FROM graph_nodes)
JOIN (SELECT protein_id AS protein2, unnest(list_distinct(domains)) AS domain FROM graph_nodes)
    USING (domain)
WHERE protein1 <> protein2 GROUP BY protein1, protein2 QUALIFY place <= 10"""

RECIPROCAL_PAIRS = """
SELECT a.edge_id AS edge1_id, b.edge_id AS edge2_id, a.src AS protein1, a.dst AS protein2,
    a.similarity AS similarity1, b.similarity AS similarity2
FROM graph_edges a
JOIN graph_edges b ON a.src = b.dst AND a.dst = b.src AND a.edge_id <> b.edge_id"""

ASYMMETRIC_PAIRS = f"{RECIPROCAL_PAIRS} WHERE abs(a.similarity - b.similarity) > 0.25"

SIMILAR_LENGTH_PAIRS = """
WITH measured AS (
    SELECT protein_id, organism, TRY_CAST(seq_length AS INT) AS length
    FROM graph_nodes WHERE regexp_full_match(seq_length, '[0-9]{1,9}'))
SELECT a.protein_id AS protein1, b.protein_id AS protein2, organism,
    a.length AS length1, b.length AS length2
FROM measured a JOIN measured b USING (organism)
WHERE a.protein_id <> b.protein_id AND abs(a.length - b.length) <= 2"""


def _build_trails_cte(start_condition: str) -> str:
    return f"""
trails(protein_id, tip, edge_ids, proteins) AS (
    SELECT src, dst, [edge_id], [src, dst] FROM graph_edges WHERE {start_condition}
    UNION ALL
    SELECT protein_id, dst, list_append(edge_ids, edge_id), list_append(proteins, dst)
    FROM trails JOIN graph_edges ON tip = src WHERE NOT list_contains(edge_ids, edge_id))"""


_REQUESTED_TRAILS = (
    f"{REQUESTED}, {_build_trails_cte('src IN (SELECT id FROM requested)')}"
)

INDIRECT_PATHS = f"""
WITH RECURSIVE {_REQUESTED_TRAILS}
SELECT protein_id, edge_ids, proteins AS path_proteins, len(edge_ids)::INT AS path_length
FROM trails WHERE len(edge_ids) BETWEEN 2 AND 5"""

TRANSITIVE_PATHS = f"""
WITH RECURSIVE {_REQUESTED_TRAILS}
SELECT protein_id, edge_ids, proteins AS transitive_path FROM trails"""

SIMILARITY_LOOPS = f"""
WITH RECURSIVE {_build_trails_cte("true")}
SELECT protein_id, edge_ids, proteins AS loop_proteins
FROM trails WHERE tip = protein_id AND len(edge_ids) > 1"""

# Count simple paths by length and keep the shortest. Every shortest path is simple, so none is missed.
_SHORTEST_PATHS = """
simple_paths(source, tip, proteins) AS (
    SELECT src, dst, [src, dst] FROM arcs
    UNION ALL
    SELECT source, dst, list_append(proteins, dst)
    FROM simple_paths JOIN arcs ON tip = src WHERE NOT list_contains(proteins, dst)),
shortest AS (
    SELECT source, tip, len(proteins) - 1 AS hops, count(*) AS paths
    FROM simple_paths GROUP BY 1, 2, 3
    QUALIFY hops = min(hops) OVER (PARTITION BY source, tip))"""

REACHABLE_PROTEINS = f"""
WITH RECURSIVE {REQUESTED},
arcs AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst), {_SHORTEST_PATHS}
SELECT source AS protein_id, tip AS reached_id, hops::INT AS hops
FROM shortest JOIN requested ON source = id"""

BETWEENNESS_TOP10 = f"""
WITH RECURSIVE {INNER_EDGES},
arcs AS (SELECT DISTINCT src, dst FROM inner_edges WHERE src <> dst), {_SHORTEST_PATHS},
scores AS (
    SELECT there.tip AS protein_id, sum(there.paths * onward.paths / whole.paths) AS total
    FROM shortest there JOIN shortest onward ON there.tip = onward.source
    JOIN shortest whole ON whole.source = there.source AND whole.tip = onward.tip
    WHERE whole.hops = there.hops + onward.hops GROUP BY there.tip)
SELECT (row_number() OVER (ORDER BY round(coalesce(total, 0), 6) DESC, protein_id))::INT AS place,
    protein_id, entry_name, coalesce(total, 0) AS score
FROM graph_nodes LEFT JOIN scores USING (protein_id) QUALIFY place <= 10"""

LOOP_GROUPS = """
WITH RECURSIVE reaches(source, tip) AS (
    SELECT src, dst FROM graph_edges
    UNION SELECT source, dst FROM reaches JOIN graph_edges ON tip = src)
SELECT there.source AS protein_id, min(there.tip) AS group_id, count(*) AS group_size
FROM reaches there JOIN reaches back ON there.source = back.tip AND there.tip = back.source
GROUP BY there.source HAVING group_size > 1"""

GRAPH_COMPONENT_SUMMARY = f"""
WITH RECURSIVE {INNER_EDGES},
ids AS (SELECT protein_id AS id FROM graph_nodes),
arcs AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other FROM inner_edges),
{build_components_cte("ids", "arcs")},
members AS (SELECT root, ec_number FROM components JOIN graph_nodes ON id = protein_id),
sizes AS (
    SELECT root, count(*) AS nodes, count(ec_number) AS labelled,
        count(DISTINCT ec_number) AS distinct_labels
    FROM members GROUP BY root),
edge_counts AS (
    SELECT root, count(*) AS edge_count FROM components JOIN inner_edges ON id = src GROUP BY root),
top_labels AS (
    SELECT root, ec_number AS top_label, count(*) AS holders
    FROM members WHERE ec_number IS NOT NULL GROUP BY root, ec_number
    QUALIFY row_number() OVER (PARTITION BY root ORDER BY holders DESC, ec_number) = 1)
SELECT root AS component_id, nodes, coalesce(edge_count, 0) AS edges, labelled, distinct_labels,
    top_label, coalesce(holders, 0) AS top_label_nodes
FROM sizes LEFT JOIN edge_counts USING (root) LEFT JOIN top_labels USING (root)"""

_SPREADING_STEPS = ",".join(f"""
scores_{step} AS (
    SELECT id, ec_class, sum(share * score) AS score
    FROM shares JOIN (FROM seeds UNION ALL FROM scores_{step - 1}) heard(other, ec_class, score)
        USING (other)
    GROUP BY id, ec_class)""" for step in range(1, 11))

SOFT_LABEL_SPREADING = f"""
WITH {INNER_EDGES},
seeds AS (
    SELECT protein_id AS id, TRY_CAST(ec_number[1] AS INT) AS ec_class, 1::DOUBLE AS score
    FROM graph_nodes WHERE regexp_matches(ec_number, '^[1-7]')),
shares AS (
    SELECT id, other, max(similarity) / sum(max(similarity)) OVER (PARTITION BY id) AS share
    FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other, similarity FROM inner_edges)
    WHERE id <> other AND similarity > 0 AND id NOT IN (SELECT id FROM seeds) GROUP BY id, other),
scores_0 AS (FROM seeds WHERE false), {_SPREADING_STEPS}
SELECT id AS protein_id, ec_class, score FROM scores_10 WHERE score > 0"""

"""DuckDB reference queries for :mod:`protkin.plans.graph_loading`."""

from protkin.plans.shared_sql import (
    ENZYME_LINKS,
    HIT_SETS,
    INNER_EDGES,
    MERGED_GRAPH,
    NEIGHBORS,
    UPDATED_NODES,
    links,
)
from protkin.schemas import TEXT_PROPERTIES


def _pair_side_columns(side: str) -> str:
    properties = [name for name in (*TEXT_PROPERTIES, "domains") if name != "ec_number"]
    columns = ", ".join(f"{side}.{name} AS {side}_{name}" for name in properties)
    return f"{columns}, len({side}.domains)::INT AS {side}_num_domains"


ANNOTATED_GRAPH_BUILD = f"""
WITH {NEIGHBORS}
SELECT a.id AS a_protein_id, b.id AS b_protein_id, links.similarity AS jaccard_similarity,
    {_pair_side_columns("a")}, {_pair_side_columns("b")},
    a.final_label AS final_ec_number_a, b.final_label AS final_ec_number_b
FROM links JOIN annotated a ON links.id = a.id JOIN annotated b ON other = b.id
WHERE a.id < b.id"""

FLAT_FILES_TO_GRAPH = f"""
WITH {HIT_SETS}, {ENZYME_LINKS},
links AS ({links("hit_sets", "hit_sets")}),
winners AS (
    SELECT links.id, number FROM links JOIN curated ON other = curated.id, unnest(numbers) t(number)
    GROUP BY links.id, number
    QUALIFY rank() OVER (PARTITION BY links.id ORDER BY count(*) DESC) = 1)
SELECT id AS protein_id, len(domains)::INT AS num_domains, degree,
    coalesce(numbers, voted, []) AS ec_numbers,
    CASE WHEN numbers IS NOT NULL THEN 'own' WHEN voted IS NOT NULL THEN 'propagated'
        ELSE 'none' END AS origin
FROM hit_sets
JOIN (SELECT id, count(*) AS degree FROM links GROUP BY id) USING (id)
LEFT JOIN curated USING (id)
LEFT JOIN (SELECT id, list(number ORDER BY number) AS voted FROM winners GROUP BY id) USING (id)"""

GRAPH_RELOAD = f"""
WITH {NEIGHBORS},
edges AS (
    SELECT src, dst, similarity FROM graph_edges
    UNION ALL (
        SELECT id, other, similarity FROM links WHERE id < other
        EXCEPT SELECT src, dst, similarity FROM graph_edges)),
nodes AS (
    SELECT id AS protein_id, final_label AS ec_number, len(domains)::INT AS num_domains,
        if(id IN (SELECT protein_id FROM graph_nodes), 'overwritten', 'created') AS outcome
    FROM annotated SEMI JOIN links USING (id)
    UNION ALL
    SELECT protein_id, ec_number, num_domains, 'kept'
    FROM graph_nodes ANTI JOIN links ON protein_id = id)
SELECT *, (SELECT count(*) FROM edges WHERE src = protein_id) AS out_edges,
    (SELECT count(*) FROM edges WHERE dst = protein_id) AS in_edges
FROM nodes"""

GRAPH_MERGE_NODES = f"WITH {MERGED_GRAPH} SELECT * FROM merged_nodes"

GRAPH_MERGE_EDGES = f"WITH {MERGED_GRAPH} SELECT * FROM merged_edges"

GRAPH_UPDATE_NODES = f"WITH {UPDATED_NODES} SELECT * FROM updated_nodes"

GRAPH_DELETE_NODES = """
WITH deleted AS (
    SELECT protein_id FROM node_edits SEMI JOIN graph_nodes USING (protein_id)
    WHERE kind = 'delete'),
edges AS (
    SELECT src, dst, src IN (FROM deleted) OR dst IN (FROM deleted) AS removed FROM graph_edges)
SELECT protein_id,
    (SELECT count(*) FROM edges WHERE src = protein_id AND NOT removed) AS out_edges,
    (SELECT count(*) FROM edges WHERE dst = protein_id AND NOT removed) AS in_edges,
    (SELECT count(*) FROM edges WHERE protein_id IN (src, dst) AND removed) AS lost_edges
FROM graph_nodes ANTI JOIN deleted USING (protein_id)"""

GRAPH_EDIT_BY_ID = """
WITH deleted AS (SELECT protein_id FROM graph_nodes WHERE protein_id = 'Z0TAV0A0A1'),
edges AS (FROM graph_edges WHERE src NOT IN (FROM deleted) AND dst NOT IN (FROM deleted)),
nodes AS (
    FROM graph_nodes WHERE protein_id NOT IN ('Z0TAV0A0A1', 'Z0TAV0A0A2')
    UNION ALL
    SELECT protein_id, reviewed, entry_name, 'Tavorin kinase 2', NULL, organism, '8', 'MWCHKMYA',
        '2.7.91.12', ['IPR100102', 'IPR100101'], 2
    FROM graph_nodes WHERE protein_id = 'Z0TAV0A0A2')
SELECT *, (SELECT count(*) FROM edges WHERE src = protein_id) AS out_edges,
    (SELECT count(*) FROM edges WHERE dst = protein_id) AS in_edges
FROM nodes"""

PARALLEL_EDGE_COMPACTION = """
SELECT src, dst, edge_id, similarity, count(*) OVER pair - 1 AS dropped_edges
FROM graph_edges WINDOW pair AS (PARTITION BY src, dst)
QUALIFY edge_id = max(edge_id) OVER pair"""

GRAPH_BULK_EXPORT = f"""
WITH {INNER_EDGES}
SELECT * REPLACE (
        CASE array_to_string(domains, ';') WHEN '' THEN []
            ELSE string_split(array_to_string(domains, ';'), ';') END AS domains),
    (SELECT count(*) FROM inner_edges WHERE src = protein_id) AS out_edges,
    (SELECT count(*) FROM inner_edges WHERE dst = protein_id) AS in_edges
FROM (SELECT * REPLACE ([d FOR d IN domains IF d IS NOT NULL] AS domains) FROM graph_nodes)"""

"""DuckDB reference queries for :mod:`protkin.plans.streams`, computed over the full history."""

from protkin.plans.shared_sql import (
    DOMAIN_LIST,
    MERGED_GRAPH,
    PROTEINS,
    UPDATED_NODES,
    links,
)

STREAM_LATEST_ENTRIES = """
SELECT * EXCLUDE (delivery_id, published_at, received_at), delivery_id, published_at,
    count(*) OVER (PARTITION BY accession) AS deliveries
FROM entry_feed WHERE accession IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY accession ORDER BY published_at DESC, delivery_id DESC) = 1"""

STREAM_ANNOTATE_ARRIVALS = f"""
WITH {PROTEINS},
arrivals AS (
    SELECT 'delivery ' || delivery_id AS id, delivery_id, accession, ec_number,
        {DOMAIN_LIST} AS domains
    FROM entry_feed WHERE accession IS NOT NULL),
donors AS (
    SELECT a.id, other, p.ec_number AS label, similarity
    FROM ({links("arrivals", "proteins")}) l
    JOIN arrivals a ON l.id = a.id JOIN proteins p ON other = p.id
    WHERE a.ec_number IS NULL AND p.ec_number IS NOT NULL AND a.accession <> other
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY similarity DESC, other) = 1)
SELECT delivery_id, accession, coalesce(ec_number, label) AS final_ec_number,
    CASE WHEN ec_number IS NOT NULL THEN 'own' WHEN label IS NOT NULL THEN 'propagated'
        ELSE 'none' END AS origin,
    other AS donor_id, similarity AS donor_similarity
FROM arrivals LEFT JOIN donors USING (id)"""

STREAM_DAILY_INTAKE = f"""
SELECT make_timestamp(epoch_us(published_at))::DATE AS publish_day, count(*) AS deliveries,
    count(DISTINCT accession) AS proteins, count(*) - count(ec_number) AS unannotated,
    count(*) FILTER (len({DOMAIN_LIST}) = 0) AS without_domains,
    count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 3600000000) AS late
FROM entry_feed GROUP BY publish_day"""

STREAM_GRAPH_MERGE = f"""
WITH {MERGED_GRAPH}
SELECT src, dst, similarity, merged_edges.outcome = 'created' AS is_new,
    a.ec_number AS src_ec_number, b.ec_number AS dst_ec_number
FROM merged_edges
LEFT JOIN merged_nodes a ON src = a.protein_id LEFT JOIN merged_nodes b ON dst = b.protein_id"""

STREAM_NODE_EDITS = f"""
WITH {UPDATED_NODES},
deleted AS (
    SELECT protein_id FROM node_edits SEMI JOIN graph_nodes USING (protein_id)
    WHERE kind = 'delete'),
ends AS (
    SELECT unnest(list_distinct([src, dst])) AS id FROM graph_edges
    WHERE src NOT IN (FROM deleted) AND dst NOT IN (FROM deleted))
SELECT *, (SELECT count(*) FROM ends WHERE id = protein_id) AS edges
FROM updated_nodes ANTI JOIN deleted USING (protein_id)"""

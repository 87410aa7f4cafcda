"""DuckDB reference queries for :mod:`protkin.plans.similarity`."""

from protkin.plans.shared_sql import AFTER_FEED, NEIGHBORS, build_components_cte

EXHAUSTIVE_JACCARD_PAIRS = f"""
WITH {NEIGHBORS}
SELECT id AS protein1, other AS protein2, similarity
FROM links WHERE id < other AND similarity >= 0.7::DOUBLE"""

TOP_NEIGHBORS = f"""
WITH {NEIGHBORS}
SELECT links.id AS protein_id,
    (row_number() OVER (PARTITION BY links.id ORDER BY similarity DESC, other))::INT AS place,
    other AS neighbor_id, similarity, ec_number AS neighbor_ec_number
FROM links JOIN proteins ON other = proteins.id QUALIFY place <= 5"""

STRONGEST_PAIRS = f"""
WITH {NEIGHBORS}
SELECT (row_number() OVER (ORDER BY similarity DESC, id, other))::INT AS place,
    id AS protein1, other AS protein2, similarity
FROM links WHERE id < other QUALIFY place <= 40"""

SIMILARITY_CLUSTERS = f"""
WITH RECURSIVE {NEIGHBORS},
with_domains AS (SELECT id FROM proteins WHERE len(domains) > 0),
strong_links AS (SELECT id, other FROM links WHERE similarity > 0.5),
{build_components_cte("with_domains", "strong_links")}
SELECT id AS protein_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size
FROM components"""

INCREMENTAL_PAIR_CHANGES = f"""
WITH {AFTER_FEED}
SELECT id AS protein1, other AS protein2,
    CASE WHEN o.similarity IS NULL THEN 'added' WHEN n.similarity IS NULL THEN 'removed'
        ELSE 'rescored' END AS change_kind,
    o.similarity AS old_similarity, n.similarity AS new_similarity
FROM links o FULL JOIN new_links n USING (id, other)
WHERE id < other AND o.similarity IS DISTINCT FROM n.similarity"""

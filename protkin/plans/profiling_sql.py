"""DuckDB reference queries for :mod:`protkin.plans.profiling`."""

from protkin.plans.shared_sql import HIT_SETS, PROTEINS, filled
from protkin.schemas import ENTRY_COLUMNS

CLEAN_DOMAIN_LISTS = f"""
WITH {PROTEINS}
SELECT id AS protein_id, ec_number, domains, len(domains)::INT AS num_domains
FROM proteins WHERE len(domains) > 0"""

NULL_AUDIT = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
    null_rows / nullif(total_rows, 0) AS null_share
FROM protein_entries""" for name in ENTRY_COLUMNS)

DUPLICATE_DOMAIN_LISTS = f"""
WITH {PROTEINS}
SELECT domains, count(*) AS proteins FROM proteins WHERE interpro IS NOT NULL
GROUP BY domains HAVING count(*) > 1"""

UNANNOTATED_PROTEINS = f"""
WITH {PROTEINS}
SELECT id AS protein_id, entry_name, organism, len(domains)::INT AS num_domains
FROM proteins WHERE ec_number IS NULL"""

COMPOSITION_LABEL_CONFLICTS = f"""
WITH {PROTEINS}
SELECT list_sort(list_distinct(domains)) AS domains,
    list_sort(list_distinct(list(ec_number))) AS ec_numbers,
    count(*) AS proteins, count(*) - count(ec_number) AS unannotated
FROM proteins WHERE len(domains) > 0
GROUP BY 1 HAVING count(DISTINCT ec_number) > 1"""

DOMAIN_FREQUENCIES = f"""
WITH used AS (
    SELECT DISTINCT *,
        accession IN (SELECT accession FROM protein_entries WHERE ec_number IS NOT NULL) AS labelled
    FROM domain_hits WHERE {filled("domain_id")})
SELECT domain_id, count(*) AS hits, count(DISTINCT accession) AS proteins,
    count(DISTINCT accession) FILTER (labelled) AS labelled_proteins,
    count(DISTINCT accession) / (SELECT count(DISTINCT accession) FROM used) AS protein_share
FROM used GROUP BY domain_id"""

DOMAIN_SOURCE_DIFFERENCES = f"""
WITH {PROTEINS}, {HIT_SETS},
both_sources AS (
    SELECT coalesce(p.id, h.accession) AS accession,
        CASE WHEN h.accession IS NULL THEN 'export_only' WHEN p.id IS NULL THEN 'file_only'
            ELSE 'both' END AS presence,
        list_sort(list_distinct(coalesce(p.domains, []))) AS exported,
        coalesce(s.domains, []) AS filed
    FROM proteins p
    FULL JOIN (SELECT DISTINCT accession FROM domain_hits) h ON p.id = h.accession
    LEFT JOIN hit_sets s ON s.id = h.accession)
SELECT accession, presence,
    [d FOR d IN exported IF NOT list_contains(filed, d)] AS only_in_export,
    [d FOR d IN filed IF NOT list_contains(exported, d)] AS only_in_file,
    len(list_intersect(exported, filed))::INT AS shared_domains
FROM both_sources WHERE exported <> filed"""

GRAPH_AUDIT = """
WITH ends AS (SELECT src AS protein_id FROM graph_edges UNION SELECT dst FROM graph_edges)
SELECT 'nodes' AS finding, count(*) AS row_count FROM graph_nodes
UNION ALL SELECT 'nodes_without_edges', count(*) FROM graph_nodes ANTI JOIN ends USING (protein_id)
UNION ALL SELECT 'nodes_with_stale_domain_count', count(*) FROM graph_nodes
    WHERE num_domains IS DISTINCT FROM len(domains)
UNION ALL SELECT 'linked_proteins_without_node', count(*)
    FROM ends ANTI JOIN graph_nodes USING (protein_id)
UNION ALL SELECT 'edges', count(*) FROM graph_edges
UNION ALL SELECT 'surplus_parallel_edges', count(*) - count(DISTINCT (src, dst)) FROM graph_edges
UNION ALL SELECT 'self_loops', count(*) FROM graph_edges WHERE src = dst
UNION ALL SELECT 'edges_to_smaller_id', count(*) FROM graph_edges WHERE src > dst
UNION ALL SELECT 'edges_with_invalid_score', count(*) FROM graph_edges
    WHERE similarity < 0 OR similarity > 1"""

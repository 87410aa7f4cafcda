"""DuckDB reference queries for :mod:`protkin.plans.graph_lookups`."""

from protkin.plans.shared_sql import INNER_EDGES, REQUESTED

GRAPH_NODE_LISTING = "SELECT * EXCLUDE (reviewed) FROM graph_nodes"

NODES_BY_ORGANISM = """
SELECT * EXCLUDE (reviewed, organism) FROM graph_nodes WHERE organism = 'Velmora tessalis'"""

NODES_WITH_MANY_DOMAINS = """
SELECT protein_id, entry_name, protein_names, num_domains FROM graph_nodes WHERE num_domains > 5"""

NODES_BY_GENE = (
    f"{GRAPH_NODE_LISTING} WHERE list_contains(string_split(gene_names, ' '), 'QZR1')"
)

NODES_BY_EC = f"{GRAPH_NODE_LISTING} WHERE list_contains(string_split(ec_number, '; '), '2.7.91.1')"

NODES_BY_MOTIF = f"{GRAPH_NODE_LISTING} WHERE contains(aa_sequence, 'WCHKMY')"

NODES_BY_ENTRY_NAME = f"{GRAPH_NODE_LISTING} WHERE entry_name = 'QZR1_VELTE'"

NODES_BY_PROTEIN_NAME = f"{GRAPH_NODE_LISTING} WHERE protein_names = 'Tavorin kinase'"

NODES_BY_DOMAIN = f"{GRAPH_NODE_LISTING} WHERE list_contains(domains, 'IPR100001')"

NODES_BY_DOMAIN_PATTERN = """
SELECT protein_id, entry_name, domains FROM graph_nodes
WHERE domains IS NOT DISTINCT FROM ['IPR100101', 'IPR100102', 'IPR100103']"""

NODE_TEXT_SEARCH = """
SELECT protein_id, entry_name, protein_names, ec_number,
    CASE WHEN protein_id ILIKE '%tav%' THEN 'protein_id'
        WHEN entry_name ILIKE '%tav%' THEN 'entry_name'
        WHEN protein_names ILIKE '%tav%' THEN 'protein_names' END AS matched_in
FROM graph_nodes WHERE matched_in IS NOT NULL"""

EDGES_ABOVE_THRESHOLD = "SELECT * FROM graph_edges WHERE similarity > 0.7::DOUBLE"

PAIR_SIMILARITY_LOOKUP = """
SELECT request_id, graph_edges.*
FROM lookup_requests JOIN graph_edges ON term = src AND second_term = dst WHERE kind = 'pair'"""

OUTGOING_NEIGHBORS = f"""
WITH {REQUESTED}, {INNER_EDGES}
SELECT src AS protein_id, edge_id, dst AS neighbor_id, entry_name, protein_names, similarity
FROM requested JOIN inner_edges ON id = src JOIN graph_nodes ON dst = graph_nodes.protein_id"""

NEIGHBORHOOD_VIEW = f"""
WITH {REQUESTED},
ends AS (
    SELECT src AS id, dst AS other, if(src = dst, 'self', 'out') AS direction, * FROM graph_edges
    UNION ALL SELECT dst, src, 'in', * FROM graph_edges WHERE src <> dst)
SELECT id AS protein_id, edge_id, other AS neighbor_id, direction, similarity, centre.ec_number,
    neighbor.entry_name AS neighbor_entry_name, neighbor.ec_number AS neighbor_ec_number
FROM requested JOIN ends USING (id)
JOIN graph_nodes centre ON id = centre.protein_id
JOIN graph_nodes neighbor ON other = neighbor.protein_id"""

BATCH_ATTRIBUTE_LOOKUP = """
WITH offered(kind, term, protein_id, entry_name) AS (
    SELECT 'gene', unnest(string_split(gene_names, ' ')), protein_id, entry_name FROM graph_nodes
    UNION SELECT 'ec', unnest(string_split(ec_number, '; ')), protein_id, entry_name
        FROM graph_nodes
    UNION SELECT 'domain', unnest(domains), protein_id, entry_name FROM graph_nodes
    UNION SELECT 'entry_name', entry_name, protein_id, entry_name FROM graph_nodes
    UNION SELECT 'protein_name', protein_names, protein_id, entry_name FROM graph_nodes)
SELECT * FROM offered SEMI JOIN lookup_requests USING (kind, term) WHERE term <> ''"""

BATCH_MOTIF_SEARCH = """
SELECT motif, protein_id, strpos(aa_sequence, motif)::INT AS first_position
FROM (SELECT DISTINCT term AS motif FROM lookup_requests WHERE kind = 'motif' AND term <> '')
JOIN graph_nodes ON contains(aa_sequence, motif)"""

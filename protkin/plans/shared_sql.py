"""SQL fragments shared by the DuckDB reference queries.

They implement the definitions directly, without optimization: similar pairs come from joining on
every shared domain. This makes them an independent check of the Spark operators.
"""

WHITESPACE_PATTERN = r"[\s\pZ\x0b\x85]"


def filled(expr: str) -> str:
    """Build a SQL predicate that checks ``expr`` contains a non-whitespace character."""
    return f"NOT regexp_full_match({expr}, '{WHITESPACE_PATTERN}*')"


def strip_sql(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def ec_prefixes_sql(label: str) -> str:
    """Build a SQL expression listing a label's distinct EC prefixes with no unknown levels."""
    return f"""list_distinct(flatten([
        [array_to_string(places[:n], '.') FOR n IN range(1, least(len(places), 4) + 1)
            IF list_bool_and([regexp_full_match(p, 'n?[0-9]+') FOR p IN places[:n]])]
        FOR places IN [string_split(split_part(piece, ';', 1), '.')
            FOR piece IN string_split({label}, '; ')]]))"""


def links(left: str, right: str, threshold: float = 0.2) -> str:
    """Build a Jaccard similarity join between two tables with ``id`` and ``domains`` columns.

    The query returns ``id``, ``other`` and ``similarity`` for pairs above the threshold.
    """

    def explode_domains(table: str) -> str:
        return f"""(SELECT id, len(list_distinct(domains)) AS size,
            unnest(list_distinct(domains)) AS domain FROM {table})"""

    return f"""
    SELECT a.id, b.id AS other, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM {explode_domains(left)} a JOIN {explode_domains(right)} b ON a.domain = b.domain AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING similarity > {threshold}::DOUBLE"""


DOMAIN_LIST = f"""coalesce(
    list_filter(string_split(interpro, ';'), lambda piece: {filled("piece")}), [])"""

PROTEINS = f"""
proteins AS (
    SELECT accession AS id, *, {DOMAIN_LIST} AS domains
    FROM (SELECT DISTINCT * FROM protein_entries))"""

NEIGHBORS = f"""{PROTEINS},
links AS ({links("proteins", "proteins")}),
labelled_links AS (
    SELECT links.*, ec_number AS label,
        row_number() OVER (PARTITION BY links.id ORDER BY similarity DESC, other) AS place
    FROM links JOIN proteins ON other = proteins.id
    WHERE ec_number IS NOT NULL),
annotated AS (
    SELECT proteins.*, other AS donor, label AS annotation, similarity,
        coalesce(ec_number, label) AS final_label
    FROM proteins LEFT JOIN labelled_links ON proteins.id = labelled_links.id AND place = 1)"""

# Proteins and similarity links after upserting the latest feed records into the export.
AFTER_FEED = f"""{NEIGHBORS},
new_proteins AS (
    SELECT id, ec_number, domains, false AS in_feed
    FROM proteins ANTI JOIN entry_feed USING (accession)
    UNION ALL
    SELECT accession, ec_number, {DOMAIN_LIST}, true FROM entry_feed WHERE accession IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY accession ORDER BY published_at DESC, delivery_id DESC) = 1),
new_links AS ({links("new_proteins", "new_proteins")})"""

ENZYME_LINKS = f"""
enzyme_lines AS (
    SELECT record_id, line_no, line[:5] AS code, {strip_sql("line[6:]")} AS content
    FROM enzyme_records,
        unnest(string_split(record_text, chr(10))) WITH ORDINALITY t(line, line_no)),
enzyme_heads AS (
    SELECT record_id, arg_min(content, line_no) FILTER (code = 'ID   ') AS number,
        string_agg(content, ' ' ORDER BY line_no) FILTER (code = 'DE   ') AS description
    FROM enzyme_lines GROUP BY record_id),
enzyme_links AS (
    SELECT {strip_sql("split_part(piece, ',', 1)")} AS id, number, description, record_id
    FROM enzyme_lines JOIN enzyme_heads USING (record_id),
        unnest(string_split(content, ';')) t(piece)
    WHERE code = 'DR   ' AND number <> '' AND id <> ''),
curated AS (SELECT id, list_sort(list(DISTINCT number)) AS numbers FROM enzyme_links GROUP BY id)"""

HIT_SETS = f"""
hit_sets AS (
    SELECT accession AS id, list_sort(list(DISTINCT domain_id)) AS domains
    FROM domain_hits WHERE {filled("domain_id")} GROUP BY accession)"""

REQUESTED = """
requested AS (
    SELECT DISTINCT term AS id FROM lookup_requests WHERE kind = 'protein' AND term IS NOT NULL)"""

INNER_EDGES = """
inner_edges AS (
    SELECT * FROM graph_edges
    WHERE src IN (SELECT protein_id FROM graph_nodes)
        AND dst IN (SELECT protein_id FROM graph_nodes))"""

MERGED_GRAPH = """
valid_loads AS (
    SELECT * FROM pair_loads
    WHERE protein1.protein_id IS NOT NULL AND protein2.protein_id IS NOT NULL
        AND similarity IS NOT NULL),
loaded_nodes AS (
    SELECT * EXCLUDE (side) FROM (
        SELECT unnest(protein1), load_id, 1 AS side FROM valid_loads
        UNION ALL SELECT unnest(protein2), load_id, 2 FROM valid_loads)
    QUALIFY row_number() OVER (PARTITION BY protein_id ORDER BY load_id DESC, side DESC) = 1),
merged_nodes AS (
    SELECT * EXCLUDE (load_id),
        if(protein_id IN (SELECT protein_id FROM graph_nodes), 'overwritten', 'created') AS outcome,
        load_id AS last_load_id
    FROM loaded_nodes
    UNION ALL SELECT *, 'kept', NULL FROM graph_nodes ANTI JOIN loaded_nodes USING (protein_id)),
merged_edges AS (
    SELECT src, dst, similarity,
        CASE WHEN bool_and(asked) THEN 'created' WHEN bool_or(asked) THEN 'matched' ELSE 'kept' END
            AS outcome
    FROM (
        SELECT src, dst, similarity, false AS asked FROM graph_edges
        UNION ALL
        SELECT protein1.protein_id, protein2.protein_id, similarity, true FROM valid_loads)
    GROUP BY src, dst, similarity)"""

UPDATED_NODES = """
last_updates AS (
    SELECT * FROM node_edits WHERE kind = 'update'
    QUALIFY row_number() OVER (PARTITION BY protein_id ORDER BY edited_at DESC, edit_id DESC) = 1),
updated_nodes AS (
    SELECT protein_id, reviewed, entry_name, u.protein_names, u.gene_names, organism, u.seq_length,
        u.aa_sequence, u.ec_number, u.domains, u.num_domains, edit_id AS last_edit_id
    FROM graph_nodes JOIN last_updates u USING (protein_id)
    UNION ALL SELECT *, NULL FROM graph_nodes ANTI JOIN last_updates USING (protein_id))"""


def build_components_cte(nodes: str, edges: str) -> str:
    """Build recursive CTEs that compute connected components as ``components(id, root)``.

    Expects ``nodes(id)`` and bidirectional ``edges(id, other)``. Only nodes with no smaller
    neighbor seed the recursion, since no other node can have the minimum ID in its component.
    """
    return f"""
flooded(id, root) AS (
    SELECT id, id FROM {nodes} WHERE id NOT IN (SELECT id FROM {edges} WHERE other < id)
    UNION SELECT other, root FROM flooded JOIN {edges} USING (id) WHERE other > root),
components AS (SELECT id, min(root) AS root FROM flooded GROUP BY id)"""

"""DuckDB reference queries for :mod:`protkin.plans.ingest`."""

from protkin.plans.shared_sql import ENZYME_LINKS, HIT_SETS

_SEARCH_RESULTS = """
pages AS (
    SELECT page_id, fetched_at, CASE WHEN json_valid(body) THEN body ELSE '{}' END::JSON AS answer
    FROM api_pages WHERE status_code = 200),
raw_results AS (
    SELECT page_id, fetched_at, result_no::INT AS result_no,
        result ->> '$.primaryAccession' AS accession,
        result ->> '$.uniProtkbId' AS entry_name,
        result ->> '$.proteinDescription.recommendedName.fullName.value' AS protein_names,
        array_to_string(result ->> '$.genes[*].geneName.value', ' ') AS gene_names,
        result ->> '$.organism.scientificName' AS organism,
        result ->> '$.sequence.length' AS seq_length,
        result ->> '$.sequence.value' AS aa_sequence,
        array_to_string(result ->> '$.proteinDescription.recommendedName.ecNumbers[*].value', '; ')
            AS ec_number,
        array_to_string(
            [(link ->> 'id') FOR link IN json_extract(result, '$.uniProtKBCrossReferences[*]')
                IF (link ->> 'database') = 'InterPro'], '; ') AS interpro
    FROM pages, unnest(json_extract(answer, '$.results[*]')) WITH ORDINALITY t(result, result_no)),
results AS (
    SELECT page_id, fetched_at, result_no,
        coalesce(COLUMNS(* EXCLUDE (page_id, fetched_at, result_no)), '')
    FROM raw_results)"""

API_PAGES_TO_CSV = f"WITH {_SEARCH_RESULTS} SELECT * EXCLUDE (fetched_at) FROM results"

CATALOG_UPSERT_FROM_API = f"""
WITH {_SEARCH_RESULTS},
exported AS (SELECT DISTINCT * FROM protein_entries),
newest AS (
    SELECT * EXCLUDE (page_id, fetched_at, result_no)
        REPLACE (replace(interpro, '; ', ';') AS interpro)
    FROM results WHERE accession <> ''
    QUALIFY row_number() OVER (
        PARTITION BY accession ORDER BY fetched_at DESC, page_id DESC, result_no DESC) = 1),
fetched AS (SELECT nullif(COLUMNS(*), '') FROM newest)
SELECT fetched.accession, reviewed, fetched.* EXCLUDE (accession),
    if(exported.accession IS NULL, 'inserted', 'replaced') AS outcome
FROM fetched LEFT JOIN exported ON fetched.accession = exported.accession
UNION ALL SELECT *, 'kept' FROM exported ANTI JOIN fetched USING (accession)"""

_ORGANISM_ENTRIES = (
    "(SELECT DISTINCT * FROM protein_entries WHERE organism = 'Velmora tessalis')"
)

ORGANISM_GZIP_DUMP = f"SELECT nullif(COLUMNS(*), '') FROM {_ORGANISM_ENTRIES}"

ORGANISM_FIRST_PAGE = f"""
SELECT * EXCLUDE (reviewed) FROM {_ORGANISM_ENTRIES} ORDER BY accession LIMIT 200"""

DOMAIN_SETS_FROM_HITS = f"""
WITH {HIT_SETS} SELECT id AS accession, domains, len(domains)::INT AS num_domains FROM hit_sets"""

ENZYME_LABELS = f"""
WITH {ENZYME_LINKS}
SELECT id AS accession, number AS ec_number, first(description ORDER BY record_id) AS description
FROM enzyme_links GROUP BY id, number"""

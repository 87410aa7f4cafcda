"""DuckDB SQL equivalents of the queries in :mod:`protkin.plans.evaluation`."""

from protkin.plans.shared_sql import (
    ENZYME_LINKS,
    NEIGHBORS,
    PROTEINS,
    ec_prefixes_sql,
    build_components_cte,
)

STAGE_COUNTS = f"""
WITH {NEIGHBORS}
SELECT 'raw_rows' AS stage, count(*) AS row_count FROM protein_entries
UNION ALL SELECT 'proteins', count(*) FROM proteins
UNION ALL SELECT 'with_interpro', count(interpro) FROM proteins
UNION ALL SELECT 'with_domains', count(*) FROM proteins WHERE len(domains) > 0
UNION ALL SELECT 'pairs', count(*) FROM links WHERE id < other
UNION ALL SELECT 'labelled_links', count(*) FROM labelled_links
UNION ALL SELECT 'annotated', count(DISTINCT id) FROM labelled_links
UNION ALL SELECT 'nodes', count(DISTINCT id) FROM links
UNION ALL SELECT 'isolated', count(*) FROM proteins ANTI JOIN links USING (id)
    WHERE len(domains) > 0"""

ANNOTATION_COVERAGE = f"""
WITH {NEIGHBORS}
SELECT if(grouping(species) = 1, 'all', 'organism') AS grain, coalesce(species, '') AS organism,
    count(*) AS proteins, count(*) - count(ec_number) AS unannotated,
    count(final_label) - count(ec_number) AS gained, gained / nullif(unannotated, 0) AS coverage
FROM (SELECT coalesce(organism, '') AS species, ec_number, final_label FROM annotated)
GROUP BY ROLLUP (species)"""

ANNOTATION_ACCURACY = f"""
WITH {NEIGHBORS}
SELECT CASE WHEN similarity <= 0.5 THEN 'low' WHEN similarity < 0.7::DOUBLE THEN 'middle'
        WHEN similarity < 1 THEN 'high' ELSE 'equal' END AS band,
    coalesce(reviewed = 'reviewed', false) AS is_reviewed,
    count(*) AS tested,
    count(*) FILTER (annotation = ec_number) AS equal_labels,
    count(*) FILTER (list_has_any(string_split(annotation, '; '), string_split(ec_number, '; ')))
        AS overlapping_labels,
    equal_labels / tested AS accuracy
FROM annotated WHERE ec_number IS NOT NULL AND annotation IS NOT NULL
GROUP BY 1, 2"""

ACCURACY_BY_EC_LEVEL = f"""
WITH {NEIGHBORS},
at_level AS (
    SELECT similarity, level::INT AS level,
        [b FOR b IN {ec_prefixes_sql("ec_number")} IF len(string_split(b, '.')) = level] AS own,
        [b FOR b IN {ec_prefixes_sql("annotation")} IF len(string_split(b, '.')) = level] AS given
    FROM annotated, range(1, 5) t(level))
SELECT CASE WHEN similarity <= 0.5 THEN 'low' WHEN similarity < 0.7::DOUBLE THEN 'middle'
        WHEN similarity < 1 THEN 'high' ELSE 'equal' END AS band,
    level, count(*) AS tested, count(*) FILTER (list_has_any(own, given)) AS correct,
    correct / tested AS accuracy
FROM at_level WHERE len(own) > 0 AND len(given) > 0 GROUP BY band, level"""

ACCURACY_AGAINST_ENZYME_FILE = f"""
WITH {NEIGHBORS}, {ENZYME_LINKS}
SELECT id AS protein_id, annotation, similarity, numbers AS curated_ec_numbers,
    CASE WHEN list_sort(list_distinct(string_split(annotation, '; '))) = numbers THEN 'equal'
        WHEN list_has_any(string_split(annotation, '; '), numbers) THEN 'overlap'
        ELSE 'different' END AS verdict
FROM annotated JOIN curated USING (id) WHERE ec_number IS NULL AND annotation IS NOT NULL"""

VOTE_PARAMETER_SEARCH = f"""
WITH {NEIGHBORS},
settings AS (
    SELECT n_neighbors, threshold::DOUBLE AS threshold
    FROM unnest([1, 3, 5]) n(n_neighbors), unnest([0.2, 0.5, 0.7]) t(threshold)),
predictions AS (
    SELECT n_neighbors, threshold, label = ec_number AS is_right
    FROM labelled_links JOIN proteins USING (id)
    JOIN settings ON place <= n_neighbors AND similarity > threshold
    WHERE ec_number IS NOT NULL
    GROUP BY n_neighbors, threshold, id, ec_number, label
    QUALIFY row_number() OVER (
        PARTITION BY n_neighbors, threshold, id ORDER BY count(*) DESC, min(place)) = 1),
scores AS (
    SELECT n_neighbors, threshold, count(is_right) AS predicted,
        count(*) FILTER (is_right) AS correct
    FROM settings LEFT JOIN predictions USING (n_neighbors, threshold)
    GROUP BY n_neighbors, threshold)
SELECT *, correct / nullif(predicted, 0) AS accuracy,
    row_number() OVER (ORDER BY correct DESC, n_neighbors, threshold DESC) = 1 AS chosen
FROM scores"""

# Isotonic regression via the max-min formula: the fitted value at a point is the maximum, over
# interval starts at or before it, of the minimum mean over interval ends at or after it.
ANNOTATION_CONFIDENCE_MODEL = f"""
WITH {NEIGHBORS},
points AS (
    SELECT similarity, count(*) AS examples, count(*) FILTER (annotation = ec_number) AS correct
    FROM annotated WHERE ec_number IS NOT NULL AND annotation IS NOT NULL GROUP BY similarity),
stretches AS (
    SELECT a.similarity AS low, b.similarity AS high,
        sum(b.correct) OVER so_far / sum(b.examples) OVER so_far AS mean
    FROM points a JOIN points b ON a.similarity <= b.similarity
    WINDOW so_far AS (PARTITION BY a.similarity ORDER BY b.similarity))
SELECT similarity, examples, correct, max(least_mean) AS confidence
FROM (
    SELECT points.*, low, min(mean) AS least_mean
    FROM points JOIN stretches ON similarity BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL"""

DOMAIN_EC_RULES = f"""
WITH {PROTEINS},
holdings AS (SELECT ec_number, unnest(list_distinct(domains)) AS domain_id FROM proteins),
totals AS (
    SELECT domain_id, count(ec_number) AS labelled, count(*) - count(ec_number) AS would_annotate
    FROM holdings GROUP BY domain_id)
SELECT domain_id, number AS ec_number, count(*) AS support, count(*) / labelled AS confidence,
    would_annotate
FROM holdings JOIN totals USING (domain_id),
    unnest(list_distinct(string_split(holdings.ec_number, '; '))) t(number)
WHERE number <> ''
GROUP BY domain_id, number, labelled, would_annotate
HAVING support >= 3 AND confidence >= 0.8::DOUBLE"""

CLUSTERS_AGAINST_ENZYME_FILE = " UNION ALL ".join(f"""(
WITH RECURSIVE {NEIGHBORS}, {ENZYME_LINKS},
with_domains AS (SELECT id FROM proteins WHERE len(domains) > 0),
kept_links AS (SELECT id, other FROM links WHERE similarity > {threshold}::DOUBLE),
{build_components_cte("with_domains", "kept_links")},
sizes AS (SELECT count(*) AS size FROM components GROUP BY root),
known AS (SELECT id, root, numbers FROM components JOIN curated USING (id))
SELECT {threshold}::DOUBLE AS threshold, (SELECT count(*) FROM sizes) AS clusters,
    (SELECT coalesce(max(size), 0) FROM sizes) AS largest_cluster,
    (SELECT count(*) FROM known) AS curated,
    count(*) FILTER (a.root = b.root) AS cluster_pairs,
    count(*) FILTER (a.numbers = b.numbers) AS function_pairs,
    count(*) FILTER (a.root = b.root AND a.numbers = b.numbers) AS agreeing_pairs,
    agreeing_pairs / nullif(cluster_pairs, 0) AS pair_precision,
    agreeing_pairs / nullif(function_pairs, 0) AS pair_recall
FROM known a JOIN known b ON a.id < b.id)""" for threshold in (0.2, 0.5, 0.7))

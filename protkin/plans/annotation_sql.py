"""DuckDB SQL equivalents of the queries in :mod:`protkin.plans.annotation`."""

from protkin.plans.shared_sql import (
    AFTER_FEED,
    INNER_EDGES,
    NEIGHBORS,
    REQUESTED,
    ec_prefixes_sql,
)

_LABELLED_PAIRS = """
labelled_pairs AS (
    SELECT a.id AS a_protein_id, b.id AS b_protein_id, links.similarity AS jaccard_similarity,
        a.ec_number AS a_ec_number, b.ec_number AS b_ec_number,
        a.final_label AS final_ec_number_a, b.final_label AS final_ec_number_b
    FROM links JOIN annotated a ON links.id = a.id JOIN annotated b ON other = b.id
    WHERE a.id < b.id)"""

PAIRS_WITH_LABEL = f"""
WITH {NEIGHBORS}, {_LABELLED_PAIRS}
SELECT * EXCLUDE (final_ec_number_a, final_ec_number_b) FROM labelled_pairs
WHERE a_ec_number IS NOT NULL OR b_ec_number IS NOT NULL"""

ANNOTATION_SPOT_CHECK = f"""
WITH {NEIGHBORS}, {_LABELLED_PAIRS}, {REQUESTED}
SELECT * FROM labelled_pairs
WHERE a_protein_id IN (SELECT id FROM requested) OR b_protein_id IN (SELECT id FROM requested)"""

ANNOTATE_NEAREST = f"""
WITH {NEIGHBORS}
SELECT id AS protein_id, list(other ORDER BY place) AS neighbors,
    list(label ORDER BY place) AS neighbor_ec_numbers,
    list(similarity ORDER BY place) AS similarities, arg_min(label, place) AS annotation
FROM labelled_links GROUP BY id"""

ANNOTATED_PROTEIN_TABLE = f"""
WITH {NEIGHBORS}
SELECT id AS protein_id, final_label AS final_ec_number,
    CASE WHEN ec_number IS NOT NULL THEN 'own' WHEN donor IS NOT NULL THEN 'propagated'
        ELSE 'none' END AS origin,
    if(origin = 'propagated', donor, NULL) AS donor_id,
    if(origin = 'propagated', similarity, NULL) AS donor_similarity
FROM annotated"""

ANNOTATE_MAJORITY_VOTE = f"""
WITH {NEIGHBORS}
SELECT id AS protein_id, label AS annotation, count(*)::INT AS votes,
    (sum(count(*)) OVER (PARTITION BY id))::INT AS voters, max(similarity) AS best_similarity
FROM labelled_links JOIN proteins USING (id)
WHERE ec_number IS NULL AND place <= 5
GROUP BY id, label
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, min(place)) = 1"""

ANNOTATE_CONSENSUS = f"""
WITH {NEIGHBORS},
voters AS (
    SELECT id, count(*) OVER (PARTITION BY id) AS voters, {ec_prefixes_sql("label")} AS branches
    FROM labelled_links JOIN proteins USING (id) WHERE ec_number IS NULL AND place <= 5),
tallies AS (
    SELECT id, branch, len(string_split(branch, '.'))::INT AS level, count(*) AS votes, voters
    FROM voters, unnest(branches) t(branch) GROUP BY id, branch, voters)
SELECT id AS protein_id, branch || repeat('.-', 4 - level) AS annotation, level, votes, voters
FROM tallies WHERE votes / voters >= 0.8::DOUBLE
QUALIFY row_number() OVER (PARTITION BY id ORDER BY level DESC, votes DESC, branch) = 1"""

ANNOTATE_WEIGHTED_SCORES = f"""
WITH {NEIGHBORS},
voters AS (
    SELECT id, similarity,
        [n FOR n IN list_distinct(string_split(label, '; ')) IF n <> ''] AS numbers
    FROM labelled_links JOIN proteins USING (id) WHERE ec_number IS NULL),
totals AS (SELECT id, sum(similarity) AS total FROM voters WHERE len(numbers) > 0 GROUP BY id)
SELECT id AS protein_id, candidate_ec, count(*) AS votes, sum(similarity) AS weight,
    sum(similarity) / total AS relevance
FROM voters JOIN totals USING (id), unnest(numbers) t(candidate_ec)
GROUP BY id, candidate_ec, total"""

ANNOTATION_CHANGES = f"""
WITH {AFTER_FEED},
new_annotations AS (
    SELECT new_links.id, first(ec_number ORDER BY similarity DESC, other) AS new_annotation
    FROM new_links JOIN new_proteins ON other = new_proteins.id
    WHERE ec_number IS NOT NULL GROUP BY new_links.id)
SELECT id AS protein_id, final_label AS old_ec_number,
    coalesce(new_proteins.ec_number, new_annotation) AS new_ec_number, in_feed
FROM new_proteins LEFT JOIN new_annotations USING (id) LEFT JOIN annotated USING (id)
WHERE old_ec_number IS DISTINCT FROM new_ec_number"""

ANNOTATE_STORED_GRAPH = f"""
WITH {INNER_EDGES},
floors AS (SELECT unnest([0.1, 0.5])::DOUBLE AS min_similarity),
links AS (
    SELECT id, other, max(similarity) AS similarity
    FROM (
        SELECT src AS id, dst AS other, similarity FROM inner_edges
        UNION ALL SELECT dst, src, similarity FROM inner_edges)
    WHERE id <> other GROUP BY id, other),
best AS (
    SELECT min_similarity, id AS protein_id, count(*) OVER own AS donors, other, similarity,
        ec_number AS annotation
    FROM links JOIN graph_nodes n ON other = n.protein_id
        JOIN floors ON similarity >= min_similarity
    WHERE ec_number IS NOT NULL
    WINDOW own AS (PARTITION BY min_similarity, id)
    QUALIFY row_number() OVER (own ORDER BY similarity DESC, other) = 1)
SELECT min_similarity, protein_id, ec_number AS own_ec_number, coalesce(donors, 0) AS donors,
    other AS donor_id, similarity AS donor_similarity, annotation,
    coalesce(ec_number, annotation) AS final_ec_number
FROM (FROM graph_nodes, floors) LEFT JOIN best USING (min_similarity, protein_id)"""

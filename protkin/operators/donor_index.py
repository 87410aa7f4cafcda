"""A reusable index of labelled proteins for annotating batches of new proteins."""

from pyspark.sql import DataFrame

from protkin.operators.annotation import resolve_labels
from protkin.operators.compositions import group_by_composition, aggregate_domain_sets
from protkin.operators.neighbors import (
    find_neighbors,
    keep_nearest,
    collect_ranked_neighbors,
)
from protkin.operators.proteins import compositions_of
from protkin.operators.similarity import Threshold

# Broadcast a batch's postings up to this size; above it, both sides of the join are shuffled.
MAX_BROADCAST_BYTES = 128 << 20

# Keep a fallback candidate per set, since a protein's own earlier version cannot be its donor.
_CHOICES = 2


class DonorIndex:
    """The labelled proteins of an export and their postings, saved on shared storage.

    Annotating a small batch scans the postings but shuffles only the matching ones.
    """

    def __init__(self, entries: DataFrame, threshold: Threshold) -> None:
        donors = compositions_of(entries.filter("ec_number IS NOT NULL"))
        self._index = (
            find_neighbors(donors, threshold).index_of(donors.members, _CHOICES).saved()
        )

    def annotate(self, proteins: DataFrame) -> DataFrame:
        """Assign final labels to rows with ``accession``, ``ec_number`` and ``domains``.

        The donor is the most similar indexed protein with a different accession. See
        :func:`~protkin.operators.annotation.resolve_labels` for the output columns.
        """
        batch = group_by_composition(proteins)
        should_broadcast = batch.posting_bytes <= MAX_BROADCAST_BYTES
        matches = self._index.match(
            aggregate_domain_sets(batch.unlabelled), broadcast=should_broadcast
        )
        candidates = collect_ranked_neighbors(keep_nearest(matches, _CHOICES))
        return resolve_labels(
            batch.attach(batch.members, candidates, "left")
            .selectExpr(
                "*", "get(filter(nearest, n -> n.neighbor_id != accession), 0) AS donor"
            )
            .selectExpr(
                "* EXCEPT (set_id, domains, nearest, donor)",
                "donor.neighbor_id AS donor_id",
                "donor.ec_number AS annotation",
                "donor.similarity",
            )
        )

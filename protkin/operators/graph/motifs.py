"""Search many sequences for many literal motifs without a cross join.

Motifs and sequences are split into short *seeds* (k-mers), which serve as join keys. Candidate
matches are then verified against the full sequence. Neither side has to fit in memory, and there
are no false negatives. Seeds are sliced from UTF-8 bytes to avoid a linear scan for each offset.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from protkin.operators.skew import repartition_small_scan
from protkin.scratch import save

# Motif seeds are broadcast up to this size; above it, both sides of the join are shuffled.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_SEED = 64


class _SeedConfig(NamedTuple):
    """Settings for sampling a seed of ``length`` bytes at every ``stride``-th sequence position.

    Each motif emits its first ``stride`` seeds, so every occurrence aligns with a sampled seed.
    """

    length: int
    stride: int

    def of_motif(self) -> str:
        starts = range(1, self.stride + 1)
        seeds = ", ".join(
            f"substring(binary(motif), {start}, {self.length})" for start in starts
        )
        return f"WHEN octet_length(motif) >= {self.length + self.stride - 1} THEN array({seeds})"

    def of_sequences(self, sequences: DataFrame) -> DataFrame:
        return (
            sequences.selectExpr("protein_id", "binary(aa_sequence) AS letters")
            .selectExpr(
                "*", f"explode_outer(sequence(1, length(letters), {self.stride})) AS at"
            )
            .selectExpr(
                "protein_id", f"xxhash64(substring(letters, at, {self.length})) AS key"
            )
        )


# Each motif uses the first config whose minimum length it meets. Longer motifs allow fewer, more
# selective sequence seeds.
_SEEDINGS = (
    _SeedConfig(9, 8),
    _SeedConfig(7, 4),
    _SeedConfig(6, 1),
    _SeedConfig(4, 1),
    _SeedConfig(2, 1),
    _SeedConfig(1, 1),
)


def find_motifs(nodes: DataFrame, motifs: DataFrame) -> DataFrame:
    """Return the nodes matching each distinct, non-empty ``motif``, with its ``first_position``."""
    seeds_expr = f"CASE {' '.join(config.of_motif() for config in _SEEDINGS)} END"
    motif_seeds = save(
        motifs.selectExpr("motif", f"explode(array_distinct({seeds_expr})) AS seed"),
        lengths=expr("collect_set(length(seed))"),
        bytes=expr(f"coalesce(sum(octet_length(motif) + {_BYTES_PER_SEED}), 0)"),
    )
    motif_keys = motif_seeds.frame.selectExpr("xxhash64(seed) AS key", "motif")
    if motif_seeds.totals["bytes"] <= MAX_BROADCAST_BYTES:
        motif_keys = broadcast(motif_keys)
    sequences = nodes.select("protein_id", "aa_sequence").filter("aa_sequence != ''")
    repartitioned = repartition_small_scan(sequences, "protein_id")
    configs = [
        config for config in _SEEDINGS if config.length in motif_seeds.totals["lengths"]
    ]
    return (
        reduce(
            DataFrame.union,
            (c.of_sequences(repartitioned) for c in configs or _SEEDINGS[:1]),
        )
        .hint("merge")
        .join(motif_keys, "key")
        .select("protein_id", "motif")
        .distinct()
        .join(sequences, "protein_id")
        .selectExpr(
            "motif", "protein_id", "instr(aa_sequence, motif) AS first_position"
        )
        .filter("first_position > 0")
    )

"""Key-to-tier lookups, such as for frequent domains, that scale to any number of keys."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, expr

from protkin.scratch import ScratchTable, save

# Inline up to this many keys in the query plan to avoid a join. Larger lookups use a table.
MAX_LITERALS = 2000
# Broadcast tables of up to this many keys (16 bytes each). Larger tables are shuffled.
MAX_BROADCAST_KEYS = 4_000_000


@dataclass(frozen=True)
class KeyTierLookup:
    """Mapping from key hashes to a small set of tiers (``grades``)."""

    grades: frozenset[int] = frozenset()
    literals: Mapping[int, int] = field(default_factory=dict)
    table: ScratchTable | None = None

    @classmethod
    def of(cls, key_tiers: DataFrame) -> Self:
        """Build a lookup from rows with a unique bigint ``key`` and its tier (``grade``)."""
        collected = dict(key_tiers.select("key", "grade").take(MAX_LITERALS + 1))
        if len(collected) <= MAX_LITERALS:
            return cls(frozenset(collected.values()), collected)
        table = save(key_tiers.select("key", "grade"), grades=collect_set("grade"))
        return cls(frozenset(table.totals["grades"]), table=table)

    def __len__(self) -> int:
        return self.table.rows if self.table else len(self.literals)

    def look_up(
        self,
        rows: DataFrame,
        key_hash: str,
        values: Mapping[int, int],
        default: int,
        name: str,
    ) -> DataFrame:
        """Add column ``name`` by mapping each key's tier through ``values``, else ``default``."""
        if not self.table:
            return rows.selectExpr(
                "*", f"{self.sql(key_hash, values, default)} AS {name}"
            )
        lookup = self.table.frame.selectExpr(
            "key AS _listed", f"{_build_case_expr('grade', values, default)} AS _value"
        )
        if len(self) <= MAX_BROADCAST_KEYS:
            lookup = broadcast(lookup)
        joined = rows.join(lookup, expr(f"{key_hash} = _listed"), "left")
        return joined.selectExpr(
            "* EXCEPT (_listed, _value)", f"nvl(_value, {default}) AS {name}"
        )

    def sql(self, key_hash: str, values: Mapping[int, int], default: int) -> str:
        """Return the :meth:`look_up` value as a SQL expression. Only valid for inlined lookups."""
        values_by_key = {
            key: values.get(tier, default) for key, tier in self.literals.items()
        }
        return _build_case_expr(key_hash, values_by_key, default)


def _build_case_expr(number: str, values: Mapping[int, int], default: int) -> str:
    """Build a CASE of IN lists that looks up ``number`` in a small, low-cardinality mapping."""
    keys_by_value = defaultdict(list)
    for key, value in sorted(values.items()):
        if value != default:
            keys_by_value[value].append(f"{key}L")
    cases = [
        f"WHEN {number} IN ({', '.join(keys)}) THEN {v}"
        for v, keys in keys_by_value.items()
    ]
    return f"CASE {' '.join(cases)} ELSE {default} END" if cases else str(default)

"""The graph's node and edge tables, and derived views shared by the operators."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class Graph(NamedTuple):
    """A protein graph.

    Attributes:
        nodes: one row per ``protein_id``, with its properties.
        edges: ``edge_id``, ``src``, ``dst`` and ``similarity``. May include parallel edges,
            self-loops and dangling edges that reference proteins missing from ``nodes``.
    """

    nodes: DataFrame
    edges: DataFrame

    @property
    def edges_between_nodes(self) -> DataFrame:
        """The edges whose endpoints both exist in ``nodes``."""
        ids = self.nodes.select("protein_id")
        return self.edges.join(ids.toDF("src"), "src", "semi").join(
            ids.toDF("dst"), "dst", "semi"
        )


def with_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``out_edges``, ``in_edges`` and total incident ``edges`` counts to ``nodes``.

    A self-loop counts once in each of the three columns.
    """
    conditions = {
        "out_edges": "protein_id = src",
        "in_edges": "protein_id = dst",
        "edges": "true",
    }
    degrees = (
        edges.selectExpr(
            "src", "dst", "explode(array_distinct(array(src, dst))) AS protein_id"
        )
        .groupBy("protein_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return nodes.join(degrees, "protein_id", "left").fillna(0, list(conditions))

"""Protein similarity graphs and enzyme annotation on Apache Spark.

Proteins are compared by the Jaccard similarity of their domain sets. Similar pairs form the edges
of a graph, and enzyme (EC) numbers are propagated to unlabelled proteins from their neighbours.
"""

__version__ = "0.1.0"

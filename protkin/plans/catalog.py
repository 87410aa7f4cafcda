"""Registry of named queries by topic, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from protkin.plans import (
    annotation,
    evaluation,
    graph_analytics,
    graph_loading,
    graph_lookups,
    ingest,
    profiling,
    similarity,
    streams,
)

TOPICS = (
    ingest,
    profiling,
    similarity,
    annotation,
    evaluation,
    graph_loading,
    graph_lookups,
    graph_analytics,
    streams,
)

# Every public function defined in a topic module is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for topic in TOPICS
    for name, member in vars(topic).items()
    if inspect.isfunction(member)
    and member.__module__ == topic.__name__
    and name[0] != "_"
}

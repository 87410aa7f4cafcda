"""Spark session setup for the CLI, configured from a settings file."""

import json
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

Setting = str | int | float | bool

# Results do not depend on session config; these defaults are tuned for the library's jobs.
DEFAULT_SETTINGS: dict[str, Setting] = {
    "spark.app.name": "protkin",
    "spark.ui.enabled": False,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # Iterative jobs reuse the same generated code across iterations.
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def load_settings(path: str) -> dict[str, Setting]:
    """Read a JSON object that maps Spark property names to values."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    if not isinstance(settings, dict):
        raise ValueError(f"{path} must hold one JSON object")
    for name, value in settings.items():
        if not name.startswith("spark.") or not isinstance(value, Setting):
            raise ValueError(
                f"{path}: {name!r} is not a Spark property with a plain value"
            )
    return settings


def build_session(settings: Mapping[str, Setting] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()

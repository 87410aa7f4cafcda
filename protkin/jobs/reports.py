"""Metrics reporting for job runs."""

import logging
from typing import Any

from protkin.sources.store import Commit

Report = dict[str, Any]

_LOG = logging.getLogger("protkin")


def publish_report(commit: Commit, job: str, **metrics: Any) -> Report:
    """Log a job's metrics and add them to the commit notes, keyed by job name."""
    _LOG.info("%s: %s", job, metrics)
    commit.notes[job] = metrics
    return metrics

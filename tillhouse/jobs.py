"""Registry of built-in jobs. A job takes a SparkSession and a folder of extracts and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import jobs as analytics
from tillhouse.learning import jobs as learning
from tillhouse.plans import backfills
from tillhouse.plans import jobs as plans
from tillhouse.quality import jobs as quality
from tillhouse.reports import jobs as reports
from tillhouse.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (
            plans,
            backfills,
            streaming,
            quality,
            reports,
            analytics,
            learning,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }

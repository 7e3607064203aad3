"""All jobs by name, for the command line and for tools that list them."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oenolytics.plans import (
    classification, day_profiles, ingest, lab_scoring, missing_values, model_selection, notes, preparation, profiling, quality_checks,
    regression, same_wines, samples, uncertainty, wine_groups,
)
from oenolytics.streaming import jobs as streaming
from oenolytics.streaming import repeats, score_alarm

JOB_MODULES = [
    profiling, day_profiles, preparation, missing_values, classification, regression, model_selection, notes, ingest, samples, same_wines,
    wine_groups, uncertainty, quality_checks, lab_scoring, streaming, repeats, score_alarm,
]

# Functions whose public name differs from the job name.
RENAMED = {"union_cohorts_job": "union_cohorts"}


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    return list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the package: name -> function of (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[RENAMED.get(name, name)] = fn
    return found

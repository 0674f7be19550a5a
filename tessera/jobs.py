"""The catalogue of jobs by name, for scripts and the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import cleaning, energy, houses, photos, streams

CATALOGUE: dict[str, Callable[[SparkSession, str], DataFrame]] = {}


def run(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Run one job on a dataset folder."""
    try:
        job = CATALOGUE[name]
    except KeyError:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(CATALOGUE))}") from None
    return job(spark, root)

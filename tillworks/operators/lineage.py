"""Materialize intermediate results in shared storage so that they survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from tillworks.session import new_scratch_path, get_shared_dir


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def pin_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint like ``pin`` and also return aggregate metrics collected in the same pass."""
    observed, observation = observe(rows, **metrics)
    return pin(observed), observation.get


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``pin``, but by writing to Parquet and reading it back.

    A checkpoint inherits its plan's size estimate, which is squared by every self-join in a loop.
    A Parquet table reports its actual size.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize like ``store`` and also return aggregate metrics collected in the same pass."""
    observed, observation = observe(rows, **metrics)
    return store(observed), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics that are collected by the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation

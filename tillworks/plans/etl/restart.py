"""Run the extract, transform and load stages as a resumable pipeline."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from tillworks.plans.etl.stages import run_extract, run_load, run_transform
from tillworks.schemas import ENTITIES
from tillworks.sources.storage import Location

log = logging.getLogger(__name__)

SNAPSHOTS, EXPORTS = "snapshots", "exports"

STEPS = ("extract", "transform", *(f"load_{entity}" for entity in ENTITIES))


def run_staged_refresh(
    spark: SparkSession,
    source_dir: str,
    run_dir: str,
    warehouse_location: str,
    stop_after: str | None = None,
    keep_new_columns: bool = False,
) -> dict[str, dict[str, int]]:
    """Execute the pending steps of the run in ``run_dir`` and return each step's row counts.

    A new ``run_dir`` starts a new run; reusing one resumes it. Steps overwrite their output and
    are marked complete only after it is fully written, so an interrupted step can safely be
    rerun. ``stop_after`` pauses the run after one of ``STEPS``. With ``keep_new_columns``,
    undeclared fields are propagated through the files as extra columns.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(
            f"stop_after must be one of {', '.join(STEPS)}, not {stop_after!r}"
        )
    snapshot_dir = f"{run_dir}/{SNAPSHOTS}"
    export_dir = f"{run_dir}/{EXPORTS}"
    actions = [
        partial(run_extract, spark, source_dir, snapshot_dir, keep_new_columns),
        partial(run_transform, spark, snapshot_dir, export_dir),
        *(
            partial(run_load, spark, export_dir, warehouse_location, [entity])
            for entity in ENTITIES
        ),
    ]
    counts = {}
    for step, action in zip(STEPS, actions, strict=True):
        marker = Location(spark, f"{run_dir}/finished/{step}.json")
        if marker.exists():
            log.info("step %s was finished by an earlier attempt", step)
        else:
            marker.create_json(
                {"rows": action(), "finished_at": datetime.now(UTC).isoformat()}
            )
        counts[step] = marker.read_json()["rows"]
        if step == stop_after:
            break
    return counts

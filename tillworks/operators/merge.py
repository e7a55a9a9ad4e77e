"""Upsert a batch of changes into a table with one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import pin_and_check_broadcast
from tillworks.operators.tables import union_all


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted, using null-safe key matching.

    ``combine`` reduces its input to one row per key and must give the same result when applied
    incrementally. If the changed keys are small enough to broadcast, unaffected target rows bypass
    the shuffle.
    """
    changes, can_broadcast = pin_and_check_broadcast(combine(changes), keys)
    if not can_broadcast:
        return combine(union_all([target, changes]))
    changed_keys = F.broadcast(
        changes.select(*(F.col(key).alias(f"_{key}") for key in keys))
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    affected = target.join(changed_keys, join_condition, "left_semi")
    unaffected = target.join(changed_keys, join_condition, "left_anti")
    return union_all([unaffected, combine(union_all([affected, changes]))])

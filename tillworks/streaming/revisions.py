"""Find orders revised within a day by joining the cart stream to the cart update stream.

Either side may arrive arbitrarily late, so a watermark could never safely evict Spark's join
state. Instead, a compact summary of each row is stored in a state table partitioned by fetch time,
and each batch is joined only to rows from the same or adjacent days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import DAY_MICROS, SECOND_MICROS, period_number
from tillworks.functions.numbers import truncate
from tillworks.operators.joins import lookup, tiled_join
from tillworks.operators.lineage import pin
from tillworks.schemas import LONG, record
from tillworks.streaming.runner import StreamRun

REVISIONS_TABLE = "cart_revisions"
SUMMARIES_TABLE = "cart_summaries"

DAYS_PER_PARTITION = 7

REVISION_SCHEMA = record(
    cart_seq=LONG,
    update_seq=LONG,
    cart_id=LONG,
    delay_seconds=LONG,
    units_before=LONG,
    units_after=LONG,
)


def keep_cart_revisions(run: StreamRun) -> None:
    """Append each cart/update pair at most a day apart to ``cart_revisions``, exactly once."""
    summary_stream = summaries(run.stream("raw_carts"), run.stream("cart_updates"))
    partition = F.floor(F.col("day") / DAYS_PER_PARTITION).cast("string")
    state_table = run.output(
        SUMMARIES_TABLE, summary_stream.schema, partition, job=REVISIONS_TABLE
    )
    revisions_table = run.output(REVISIONS_TABLE, REVISION_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state table is written last, so a retried batch still treats its rows as new.
        if state_table.holds(batch_id):
            return
        new_rows = pin(batch_df.distinct())
        candidate_days = new_rows.select(
            "id", F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1))
        )
        candidate_days = candidate_days.toDF("id", "day")
        existing_rows = state_table.read(state_table.partitions_of(candidate_days))
        if existing_rows.isEmpty():
            pairs = cart_revisions(new_rows, new_rows)
        else:
            join_keys = candidate_days.select(_join_key()).distinct()
            candidates = lookup(
                existing_rows.select("*", _join_key()),
                join_keys,
                "meeting",
                "left_semi",
            )
            existing_rows = pin(candidates.drop("meeting"))
            new_rows = pin(
                new_rows.join(existing_rows, ["is_edit", "seq"], "left_anti")
            )
            new_cart_pairs = cart_revisions(
                new_rows, new_rows.unionByName(existing_rows)
            )
            pairs = new_cart_pairs.union(cart_revisions(existing_rows, new_rows))
        if not revisions_table.holds(batch_id):
            revisions_table.append(pairs, progress=batch_id)
        state_table.append(new_rows, progress=batch_id)

    run.consume(REVISIONS_TABLE, summary_stream, process_batch)


def summaries(carts: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize carts and updates for the join, dropping rows with a null ID or version."""

    def summarize(df: DataFrame, is_edit: bool) -> DataFrame:
        return df.dropna(subset=["id", "__v"]).select(
            F.lit(is_edit).alias("is_edit"),
            "seq",
            "id",
            period_number("fetched_at", DAY_MICROS).alias("day"),
            F.col("__v").alias("version"),
            F.unix_micros("fetched_at").alias("fetched"),
            _sum_units(F.col("products")).alias("units"),
        )

    return summarize(carts, is_edit=False).union(summarize(updates, is_edit=True))


def cart_revisions(cart_summaries: DataFrame, update_summaries: DataFrame) -> DataFrame:
    """Join each cart to its higher-version updates fetched at most a day later.

    Carts are selected from ``cart_summaries`` and updates from ``update_summaries``. The join key
    is cart ID and fetch day. Skewed keys are split into tiles, pruning rows whose version or
    timestamp rules out any match.
    """
    payload = F.struct("seq", "version", "fetched", "units")
    carts = cart_summaries.filter("NOT is_edit").select(
        _join_key(), payload.alias("cart")
    )
    updates = (
        update_summaries.filter("is_edit")
        .withColumn("day", F.explode(F.array(F.col("day"), F.col("day") - 1)))
        .select(_join_key(), payload.alias("edit"))
    )
    cart, update = F.col("cart"), F.col("edit")
    delay = update["fetched"] - cart["fetched"]
    higher_version = (cart["version"], update["version"])
    not_earlier = (cart["fetched"], update["fetched"] + 1)
    within_a_day = (-cart["fetched"], DAY_MICROS + 1 - update["fetched"])
    return (
        tiled_join(
            carts, updates, "meeting", less=[higher_version, not_earlier, within_a_day]
        )
        .select(
            cart["seq"],
            update["seq"],
            "meeting.id",
            F.floor(delay / SECOND_MICROS),
            cart["units"],
            update["units"],
        )
        .toDF(*REVISION_SCHEMA.names)
    )


def _join_key() -> Column:
    return F.struct("id", "day").alias("meeting")


def _sum_units(items: Column) -> Column:
    def add_quantity(acc: Column, item: Column) -> Column:
        return acc + F.coalesce(truncate(item["quantity"]), F.lit(0))

    return F.coalesce(F.aggregate(items, F.lit(0).cast("long"), add_quantity), F.lit(0))

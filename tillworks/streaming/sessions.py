"""Sessionize each user's carts, starting a new session when the inactivity gap is exceeded.

Spark's session windows need a watermark to emit changes and would drop carts that arrive behind it.
The sessions table is the state instead, so an arbitrarily late cart can extend or merge sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import month_label, parse_instant, period_number
from tillworks.functions.numbers import total
from tillworks.operators.lineage import pin
from tillworks.streaming.runner import StreamRun

SESSIONS_TABLE = "user_sessions"

# Partition for sessions that carts from more than one month could extend.
CROSS_MONTH_PARTITION = "between-months"


def keep_user_sessions(run: StreamRun, gap: timedelta = timedelta(minutes=30)) -> None:
    """Maintain ``user_sessions``, including open sessions, rewriting only affected partitions."""
    event_time = parse_instant(F.col("date"))
    cart_events = run.stream("raw_carts").select(
        F.col("userId").alias("user_id"),
        event_time.alias("session_start"),
        event_time.alias("session_end"),
        F.lit(1).cast("long").alias("n_rows"),
        F.array_size("products").cast("long").alias("n_lines"),
    )
    table = run.output(SESSIONS_TABLE, cart_events.schema, _partition_label(gap))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        # Carts in one gap-sized time bucket share a session, so pre-aggregate to limit user skew.
        time_bucket = period_number("session_start", gap // timedelta(microseconds=1))
        intervals = pin(
            _aggregate_intervals(
                batch_df, F.struct(time_bucket, month_label("session_start"))
            )
        )
        months = intervals.select(month_label("session_start")).distinct().collect()
        partitions = [CROSS_MONTH_PARTITION, *(month for (month,) in months)]
        table.replace(
            merge_intervals(table.read(partitions).unionByName(intervals), gap),
            partitions,
            batch_id,
        )

    run.consume(
        SESSIONS_TABLE,
        cart_events.dropna(subset=["user_id", "session_start"]),
        process_batch,
    )


def merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's time intervals that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("session_start") <= _shift_timestamp(prev_max_end, gap), 0
    ).otherwise(1)
    sessionized = intervals.withColumn("opens", is_new_session).withColumn(
        "number", F.sum("opens").over(user_window)
    )
    return _aggregate_intervals(sessionized, F.col("number"))


def _aggregate_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.groupBy("user_id", group_key.alias("group"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            total("n_rows").alias("n_rows"),
            total("n_lines").alias("n_lines"),
        )
        .drop("group")
    )


def _partition_label(gap: timedelta) -> Column:
    earliest_month = month_label(_shift_timestamp(F.col("session_start"), -gap))
    latest_month = month_label(_shift_timestamp(F.col("session_end"), gap))
    return F.when(earliest_month == latest_month, earliest_month).otherwise(
        CROSS_MONTH_PARTITION
    )


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )

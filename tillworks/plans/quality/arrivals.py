"""Late-arrival and volume anomaly checks for carts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import (
    DAY_MICROS,
    HOUR_MICROS,
    parse_instant,
    utc_day,
    utc_month,
)
from tillworks.functions.numbers import total
from tillworks.operators.lineage import pin

# Inclusive upper bound, in microseconds, of each band of delay between placing and fetching a cart.
DELAY_BANDS = {
    "early": -1,
    "within_hour": HOUR_MICROS,
    "within_day": DAY_MICROS,
    "within_week": 7 * DAY_MICROS,
}


def late_arrivals(carts: DataFrame) -> DataFrame:
    """Count dated cart records by fetch month and ingestion delay band.

    ``max_days_late`` is the lookback that a backfill or watermark would have needed.
    """
    placed_at = parse_instant(F.col("date"))
    delays = carts.select(
        utc_month("fetched_at").alias("month"),
        (F.unix_micros("fetched_at") - F.unix_micros(placed_at)).alias("delay"),
    )
    delay = F.col("delay")
    band = F.coalesce(
        *(F.when(delay <= max_delay, name) for name, max_delay in DELAY_BANDS.items())
    )
    return delays.groupBy("month").agg(
        F.count(delay).alias("n_dated"),
        *(F.count_if(band == name).alias(name) for name in DELAY_BANDS),
        F.count_if(delay > max(DELAY_BANDS.values())).alias("later"),
        F.ceil(F.max(delay) / DAY_MICROS).alias("max_days_late"),
    )


def volume_anomalies(
    lines: DataFrame, weeks: int = 4, factor: float = 2, min_usual: int = 5
) -> DataFrame:
    """Flag days whose line count suggests a duplicate or missing load.

    A count is anomalous above ``baseline * factor`` or below ``baseline / factor``. The baseline is
    the median for the same weekday over the previous ``weeks`` and must be at least ``min_usual``.
    Days with no lines count as 0 and are also reported, up to the latest day with data.
    """
    daily_counts = pin(lines.groupBy(utc_day("date").alias("day")).count()).dropna()
    weeks_back = F.col("weeks_back")
    lag_exprs = (
        total(F.when(weeks_back == i, F.col("count"))) for i in range(weeks + 1)
    )
    lagged_counts = (
        daily_counts.withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(weeks)))
        )
        .groupBy(F.date_add("day", weeks_back * 7).alias("day"))
        .agg(F.array(*lag_exprs).alias("by_week"))
    )
    sorted_history = F.sort_array(F.slice("by_week", 2, weeks))
    n_lines = F.col("by_week")[0]
    baseline = (sorted_history[(weeks - 1) // 2] + sorted_history[weeks // 2]) / 2
    direction = F.when(n_lines > baseline * factor, "high").when(
        n_lines < baseline / factor, "low"
    )
    return (
        lagged_counts.filter(
            (baseline >= min_usual)
            & (F.col("day") <= daily_counts.agg(F.max("day")).scalar())
        )
        .select(
            "day",
            n_lines.alias("n_lines"),
            baseline.alias("usual_lines"),
            direction.alias("side"),
        )
        .dropna(subset="side")
    )

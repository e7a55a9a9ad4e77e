"""Recency, frequency and monetary value (RFM) scoring for buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.functions.numbers import total
from tillworks.operators.grouping import aggregate_by_key
from tillworks.operators.lineage import pin_with_metrics
from tillworks.operators.ranking import value_ranks
from tillworks.plans.sales.revenue import priced_lines

MAX_SCORE = 5


def summarize_buyers(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``n_carts`` and ``revenue_cents`` per user id with a dated line.

    Recency is measured from the latest order date across all of these users.
    """
    dated_lines = lines.select(
        "user_id", utc_day("date").alias("day"), "cart_id", "product_id", "quantity"
    ).dropna(subset=["user_id", "day"])
    # Size the tasks from all lines with a user id to avoid parsing every date a second time.
    user_lines = lines.dropna(subset="user_id")
    buyers, metrics = pin_with_metrics(
        aggregate_by_key(
            priced_lines(products, dated_lines, keyed_like=user_lines),
            "user_id",
            distinct="cart_id",
            keyed_like=user_lines,
            last_day=(F.max, F.unix_date("day").cast("long")),
            revenue_cents=(total, "revenue_cents"),
        ).withColumnRenamed("n_distinct", "n_carts"),
        latest_day=F.max("last_day"),
    )
    recency = F.lit(metrics["latest_day"]) - F.col("last_day")
    return buyers.select(
        "user_id", recency.alias("recency_days"), "n_carts", "revenue_cents"
    )


def user_rfm_scores(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return buyer summaries with a quintile score from 1 to 5 for each RFM measure.

    Scores are based on the fraction of buyers that rank strictly lower, so ties get the same score.
    Only the twelve quintile thresholds are attached to the buyer rows.
    """
    buyers = summarize_buyers(products, lines)
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("n_carts"),
        "m_score": F.col("revenue_cents"),
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "score", "merit"
    )

    def quintile_threshold(name: str, quintile: int) -> Column:
        above_quintile = F.col("below") * MAX_SCORE >= F.col("size") * quintile
        return F.min(F.when((F.col("score") == name) & above_quintile, F.col("merit")))

    thresholds = F.struct(
        *(
            F.array(
                *(
                    quintile_threshold(name, quintile)
                    for quintile in range(1, MAX_SCORE)
                )
            ).alias(name)
            for name in measures
        )
    )

    def compute_score(name: str) -> Column:
        return 1 + F.array_size(
            F.filter(
                F.col("steps")[name], lambda threshold: measures[name] >= threshold
            )
        )

    return (
        buyers.withColumn(
            "steps", value_ranks(unpivoted, ["score"], "merit").agg(thresholds).scalar()
        )
        .withColumns({name: compute_score(name) for name in measures})
        .drop("steps")
    )

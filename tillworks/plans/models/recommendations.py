"""Recommend products that a buyer has not yet purchased.

A product's score is the probability that the buyer's next purchase is in its category, times its
share of that category's purchases. The ranking within a category is therefore the same for all
buyers, so the exact top k can be found without scoring each buyer against the whole catalog.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.functions.numbers import total
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin, pin_with_metrics
from tillworks.operators.ranking import top_k_per_group, with_position
from tillworks.operators.tables import union_all

# Pseudo-count of purchases that smooths a buyer's category affinity toward the global average.
PRIOR_PURCHASES = 40

RANKS_PER_TASK = 10_000


def recommend_products(
    products: DataFrame, lines: DataFrame, cutoff: date, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unpurchased products for each user who has ordered a catalog product.

    Uses only lines for catalog products dated before ``cutoff``. Products with a null category are
    treated as one separate category.
    """
    catalog = products.select(
        F.col("id").alias("product_id"), F.struct("category").alias("shelf")
    )
    history = lines.filter(F.col("user_id").isNotNull() & (utc_day("date") < cutoff))
    purchases, metrics = pin_with_metrics(
        lookup(
            history.select("user_id", "product_id").distinct(),
            catalog,
            "product_id",
            "inner",
        ),
        n_purchases=F.count("*"),
    )
    popularity = pin(
        purchases.groupBy("product_id", "shelf").agg(F.count("*").alias("buyers"))
    )
    user_purchase_counts = pin(
        purchases.groupBy("user_id").agg(F.count("*").alias("n_owned"))
    )

    ranked_by_category = with_position(
        popularity, ["shelf", F.desc("buyers"), "product_id"]
    )
    category_stats = ranked_by_category.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("buyers").alias("purchases"),
    )
    affinity_ranges = lookup(
        purchases.groupBy("user_id", "shelf").count(), category_stats, "shelf"
    ).select(
        "user_id",
        (F.col("count") / F.col("purchases")).alias("taste"),
        "first",
        F.least("last", F.col("first") + F.col("count") + k - 1).alias("last"),
    )
    # In categories a buyer has not purchased from, scores follow global product popularity.
    global_ranges = user_purchase_counts.selectExpr(
        "user_id", "1 AS first", f"n_owned + {k} AS last"
    )
    candidates = union_all(
        [
            _select_rank_ranges(affinity_ranges, ranked_by_category),
            _select_rank_ranges(
                global_ranges,
                with_position(popularity, [F.desc("buyers"), "product_id"]),
            ),
            purchases.withColumn("owned", F.lit(True)),
        ]
    )
    prior = PRIOR_PURCHASES / max(metrics["n_purchases"], 1)
    weight = F.max("buyers") * (total("taste") + prior)
    weighted_candidates = (
        candidates.groupBy("user_id", "product_id")
        .agg(weight.alias("weight"), F.max("owned").alias("owned"))
        .filter(F.col("owned").isNull())
    )
    top_candidates = top_k_per_group(
        weighted_candidates, ["user_id"], [F.desc("weight"), "product_id"], k
    )
    score = F.col("weight") / (F.col("n_owned") + PRIOR_PURCHASES)
    return top_candidates.join(user_purchase_counts, "user_id").select(
        "user_id", "position", "product_id", score.alias("score")
    )


def _select_rank_ranges(rank_ranges: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the products ranked from ``first`` to ``last`` (inclusive) for each range."""
    chunk_starts = F.sequence("first", "last", F.lit(RANKS_PER_TASK))
    positions = F.sequence(
        "start", F.least(F.col("start") + RANKS_PER_TASK - 1, "last")
    )
    exploded_ranks = (
        rank_ranges.withColumn("start", F.explode(chunk_starts))
        .repartition("user_id", "start")
        .withColumn("position", F.explode(positions))
        .drop("first", "last", "start")
    )
    return lookup(exploded_ranks, ranking.drop("shelf"), "position", "inner").drop(
        "position"
    )

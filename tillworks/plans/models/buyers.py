"""Buyer segmentation and repeat-purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_day
from tillworks.operators.joins import ROWS_PER_TASK
from tillworks.operators.lineage import pin_with_metrics
from tillworks.operators.ranking import top_k

SEGMENT_FEATURES = ("recency_days", "n_carts", "revenue_cents")


def segment_users(buyers: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Assign each buyer summary a ``segment`` from 1 to ``k``, ordered by increasing spend.

    Segments are k-means clusters of the log-transformed, standardized RFM features.
    """
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in SEGMENT_FEATURES]
    n_buyers, *feature_stats = buyers.agg(
        F.count("*"),
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features),
    ).first()
    if not n_buyers:
        return buyers.withColumn("segment", F.lit(1))
    standardized = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    )
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardized)))
    kmeans = KMeans(k=k, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster")
    # Coalesce first: the partition count is sized for cart lines, and every iteration scans them all.
    n_cores = buyers.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(2 * n_cores, n_buyers // ROWS_PER_TASK)
    clustered = kmeans.fit(features_df.coalesce(n_partitions)).transform(features_df)

    spending = clustered.groupBy("cluster").agg(
        F.avg(log_features[-1]).alias("spending")
    )
    cluster_ranks = top_k(spending, ["spending", "cluster"], k)
    return clustered.join(F.broadcast(cluster_ranks), "cluster").select(
        *buyers.columns, F.col("position").cast("int").alias("segment")
    )


def predict_repeat_purchase(
    lines: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each prior buyer's probability of ordering in the ``horizon_days`` from ``cutoff``.

    Data on or after the cutoff is excluded. A logistic regression is trained on features as of one
    horizon earlier, labeled by subsequent orders, then applied to features as of the cutoff.
    """
    day, as_of = F.col("day"), F.col("as_of")
    orders = lines.select("user_id", "cart_id", utc_day("date").alias("day"))
    orders = orders.filter(F.col("user_id").isNotNull() & (day < cutoff))
    features_df = _build_features_and_labels(
        orders, [cutoff - timedelta(horizon_days), cutoff], horizon_days
    )
    features_df, metrics = pin_with_metrics(
        features_df,
        n_examples=F.count_if(as_of < cutoff),
        n_returned=F.count_if(F.col("label") == 1),
    )
    scoring_df = features_df.filter(as_of == cutoff)
    if 0 < metrics["n_returned"] < metrics["n_examples"]:
        regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        training_df = features_df.filter(as_of < cutoff)
        model = regression.fit(
            training_df.withColumn("features", array_to_vector(F.col("features")))
        )
        terms = (
            F.col("features")[i] * float(w) for i, w in enumerate(model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        probability = F.lit((metrics["n_returned"] + 1) / (metrics["n_examples"] + 2))

    cart_counts = orders.groupBy("user_id").agg(
        F.count_distinct("cart_id").alias("n_carts")
    )
    return scoring_df.join(cart_counts, "user_id").select(
        "user_id", "n_carts", "recency_days", probability.alias("probability")
    )


def _build_features_and_labels(
    orders: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build ``features`` from prior orders for each user and ``as_of`` date.

    ``label`` indicates whether the user ordered on or after that date.
    """
    age_days = F.datediff("as_of", "day").cast("long")
    prior_order_age = F.when(age_days > 0, age_days)
    feature_exprs: dict[str, Column] = {
        "recency_days": F.min(prior_order_age),
        "tenure_days": F.max(prior_order_age),
        "order_days": F.count(prior_order_age),
        "recent_order_days": F.count_if(prior_order_age <= horizon_days),
        "usual_gaps_missed": F.min(prior_order_age)
        * F.count(prior_order_age)
        / F.max(prior_order_age),
    }
    return (
        orders.select("user_id", "day")
        .distinct()
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("user_id", "as_of")
        .agg(
            F.bool_or(age_days <= 0).cast("double").alias("label"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .filter(F.col("order_days") > 0)
        .withColumn("features", F.array(*map(F.log1p, feature_exprs)))
    )

"""Predict each product's category from its text, using the other products as training data.

Each token votes for the categories of the products that contain it. The model is just a table of
counts, so a product's own label can be subtracted exactly, making every prediction leave-one-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import empty_to_null, words
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin
from tillworks.operators.ranking import top_k

# Smoothing pseudo-count added to the denominator of each token's category share.
PRIOR_PRODUCTS = 2

# Shares are raised to this power so that one discriminative token outweighs many common ones.
SCORE_EXPONENT = 4


def tokenize_product() -> Column:
    """Return the distinct lowercase tokens in a product's full title and description."""
    return words(F.concat_ws(" ", "title", "description"))


def predict_category(products: DataFrame) -> DataFrame:
    """Return each product's actual and predicted category, with its vote share as the confidence.

    Products with no votes fall back to the most common category and its share of all products.
    """
    tokenized = pin(
        products.dropna(subset="id").select(
            "id",
            empty_to_null("category").alias("category"),
            tokenize_product().alias("words"),
        )
    )
    tokens = tokenized.select("id", "category", F.explode("words").alias("word"))
    share = _leave_one_out_share(F.col("tally"), PRIOR_PRODUCTS)
    predictions = (
        lookup(tokens, _count_word_categories(tokens), "word", "inner")
        .withColumn("tally", F.explode("tallies"))
        .filter(share > 0)
        .groupBy("id", "tally.candidate")
        .agg(F.sum(share**SCORE_EXPONENT).cast("float").alias("votes"))
        .groupBy("id")
        .agg(
            F.max(F.struct("votes", "candidate"))["candidate"].alias("winner"),
            (F.max("votes") / F.sum("votes")).alias("winning_share"),
        )
    )
    labels = tokenized.drop("words")
    return (
        _with_most_common_category(labels)
        .join(predictions, "id", "left")
        .select(
            *labels.columns,
            F.coalesce("winner", "commonest.candidate").alias("predicted_category"),
            F.coalesce("winning_share", "commonest.share").alias("confidence"),
        )
    )


def _count_word_categories(tokens: DataFrame) -> DataFrame:
    """Return one row per word, with its per-category counts in ``tallies``."""
    counts = tokens.dropna(subset="category").groupBy("word", "category").count()
    totals = counts.groupBy("word").agg(F.sum("count").alias("out_of"))
    return (
        counts.join(totals, "word")
        .groupBy("word")
        .agg(_collect_category_counts().alias("tallies"))
    )


def _with_most_common_category(labels: DataFrame) -> DataFrame:
    """Add the leave-one-out most common category, always one of the top two, as ``commonest``."""
    counts = labels.dropna(subset="category").groupBy("category").count()
    top_categories = top_k(counts, [F.desc("count"), F.desc("category")], 2)
    top_counts = top_categories.withColumn(
        "out_of", counts.agg(F.sum("count")).scalar()
    ).agg(_collect_category_counts())

    def score_candidate(category_count: Column) -> Column:
        share = _leave_one_out_share(category_count, 0)
        candidate = category_count["candidate"]
        return F.when(
            share > 0, F.struct(share.alias("share"), candidate.alias("candidate"))
        )

    return labels.withColumn("tallies", top_counts.scalar()).withColumn(
        "commonest", F.array_max(F.transform("tallies", score_candidate))
    )


def _collect_category_counts() -> Column:
    return F.collect_list(
        F.struct(F.col("category").alias("candidate"), "count", "out_of")
    )


def _leave_one_out_share(category_count: Column, prior: int) -> Column:
    """Return a candidate's share of the counts, excluding the row's own ``category`` label."""
    is_own_category = (
        category_count["candidate"].eqNullSafe(F.col("category")).cast("int")
    )
    is_labelled = F.col("category").isNotNull().cast("int")
    return F.try_divide(
        category_count["count"] - is_own_category,
        category_count["out_of"] - is_labelled + prior,
    )

"""Assortment reports: price tier breakdown, top-rated products and duplicate listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.pricing import MAX_RATING, TIER_LABELS
from tillworks.functions.text import collapse_whitespace
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin
from tillworks.operators.ranking import top_k_per_group


def category_tier_matrix(products: DataFrame) -> DataFrame:
    """Count products by price tier and summarize ratings for each category, including null."""
    tier = F.col("price_tier")
    return products.groupBy("category").agg(
        *(F.count_if(tier == label).alias(label.lower()) for label in TIER_LABELS),
        F.count_if(tier.isNull()).alias("no_tier"),
        F.count("*").alias("n_products"),
        (F.count_if("high_rated") / F.count("*")).alias("high_rated_share"),
        F.avg("rating_rate").alias("avg_rating"),
    )


def weighted_top_rated(
    products: DataFrame, k: int = 10, prior_votes: int = 50
) -> DataFrame:
    """Return the top ``k`` products per category by Bayesian average rating.

    Each product's votes are averaged with ``prior_votes`` votes at the catalog's mean rating, so a
    small number of votes cannot inflate its score.
    """
    rating = F.col("rating_rate")
    votes = F.col("rating_count").cast("double")
    rated = products.dropna(subset=["id", "category"]).filter(
        rating.between(0, MAX_RATING) & (votes >= 1)
    )
    catalog_mean = rated.agg(F.sum(votes * rating) / F.sum(votes)).scalar()
    scored = rated.withColumn(
        "score", (votes * rating + prior_votes * catalog_mean) / (votes + prior_votes)
    )
    return top_k_per_group(scored, ["category"], [F.desc("score"), "id"], k).select(
        "category", "position", "id", "title", "rating_rate", "rating_count", "score"
    )


def duplicate_listings(products: DataFrame) -> DataFrame:
    """Find products with the same category and title, after normalizing case and whitespace.

    Each row includes its group's smallest id, size and lowest price; no pairs are generated.
    """
    listing_key = F.struct(
        "category", collapse_whitespace(F.lower("title")).alias("title")
    )
    listings = pin(
        products.filter(F.col("id").isNotNull() & (F.col("title") != "")).select(
            "id", "price", listing_key.alias("listing")
        )
    )
    groups = listings.groupBy("listing").agg(
        F.min("id").alias("kept_id"),
        F.count("*").alias("n_listings"),
        F.min("price").alias("lowest_price"),
    )
    return lookup(
        listings, groups.filter(F.col("n_listings") > 1), "listing", "inner"
    ).select("id", "kept_id", "n_listings", "price", "lowest_price")

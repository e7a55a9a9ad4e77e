"""Entry points that train and apply the models on the raw feeds in a landing folder.

Forward-looking models take a ``cutoff`` that ends their training data. The defaults hold out the
end of 2024 so that predictions can be backtested against actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.cleaning.queries import (
    clean_carts,
    clean_products,
    products_and_lines,
)
from tillworks.plans.customers.scores import summarize_buyers
from tillworks.plans.models import buyers, categories, demand, prices, recommendations

LAST_QUARTER_START = date(2024, 10, 1)
LAST_FOUR_WEEKS_START = date(2024, 12, 2)


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict product categories from text, to impute missing labels and flag suspect ones."""
    return categories.predict_category(clean_products(spark, data_dir))


def estimate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price from its text and category."""
    return prices.estimate_price(clean_products(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return buyers.segment_users(summarize_buyers(*products_and_lines(spark, data_dir)))


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict each buyer's probability of ordering again within 90 days of the cutoff."""
    return buyers.predict_repeat_purchase(clean_carts(spark, data_dir), cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Recommend ten products that each buyer has not yet purchased."""
    return recommendations.recommend_products(
        *products_and_lines(spark, data_dir), cutoff
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FOUR_WEEKS_START
) -> DataFrame:
    """Forecast daily units per category for the four weeks starting at the cutoff."""
    return demand.forecast_category_demand(*products_and_lines(spark, data_dir), cutoff)

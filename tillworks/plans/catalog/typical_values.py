"""Imputation and price outlier detection using exact medians and quartiles per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.pricing import cents
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin
from tillworks.operators.ranking import lower_median, quantile, value_ranks
from tillworks.operators.tables import union_all
from tillworks.plans.cleaning.rules import classify_products

# Maps each imputed column to the flag column that marks its imputed values.
FILL_FLAGS = {"price": "price_filled", "rating_rate": "rating_filled"}


def fill_missing_values(products: DataFrame) -> DataFrame:
    """Impute missing prices and ratings with the category's lower median, and flag them.

    Falls back to the catalog-wide median if the category is null or has no values.
    """
    products = pin(products.select("id", "category", *FILL_FLAGS))
    unpivoted = products.unpivot("category", list(FILL_FLAGS), "measure", "value")
    # Include each value twice: in its category, and under null for the catalog-wide median.
    with_global = union_all(
        [unpivoted.dropna(subset="category"), unpivoted.drop("category")]
    )
    medians = pin(
        value_ranks(with_global, ["category", "measure"], "value")
        .groupBy("category")
        .pivot("measure", list(FILL_FLAGS))
        .agg(lower_median("value"))
        .select("category", F.struct(*FILL_FLAGS).alias("typical"))
    )
    global_medians = (
        medians.filter(F.col("category").isNull()).select("typical").scalar()
    )

    imputed_cols = {}
    for name, flag in FILL_FLAGS.items():
        value = F.coalesce(F.col(name), F.col("typical")[name], F.col("overall")[name])
        imputed_cols |= {name: value, flag: F.col(name).isNull() & value.isNotNull()}
    with_medians = lookup(products, medians, "category").withColumn(
        "overall", global_medians
    )
    return classify_products(with_medians.withColumns(imputed_cols)).select(
        *products.columns, "price_tier", "high_rated", *FILL_FLAGS.values()
    )


def price_outliers(products: DataFrame, factor: float = 4) -> DataFrame:
    """Find prices above ``Q3 * factor`` or below ``Q1 / factor`` for their category."""
    prices = pin(
        products.select("id", "category", cents(F.col("price")).alias("cents")).dropna()
    )
    quartiles = (
        value_ranks(prices, ["category"], "cents")
        .groupBy("category")
        .agg(
            quantile("cents", 0.25).alias("q1_cents"),
            quantile("cents", 0.75).alias("q3_cents"),
        )
    )
    price = F.col("cents")
    outlier_side = F.when(price > F.col("q3_cents") * factor, "high").when(
        price < F.col("q1_cents") / factor, "low"
    )
    return (
        lookup(prices, quartiles, "category", "inner")
        .withColumn("side", outlier_side)
        .dropna(subset="side")
        .select(
            "id", "category", price.alias("price_cents"), "q1_cents", "q3_cents", "side"
        )
    )

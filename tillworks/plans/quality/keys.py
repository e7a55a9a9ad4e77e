"""Checks on the star schema's primary and foreign keys, which the warehouse does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.hashing import fingerprint
from tillworks.functions.numbers import total
from tillworks.operators.joins import lookup
from tillworks.operators.tables import union_with_label


def find_key_violations(records: DataFrame) -> DataFrame:
    """Find null and duplicate ids in a raw feed.

    A duplicate id is a harmless ``repeat`` if its records are identical, otherwise a ``conflict``.
    """
    id_stats = records.groupBy("id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(fingerprint(records.drop("seq").schema)).alias("n_variants"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    violation_type = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("n_variants") > 1, "conflict")
        .when(F.col("n_rows") > 1, "repeat")
    )
    return id_stats.select(
        "id", violation_type.alias("problem"), *id_stats.columns[1:]
    ).dropna(subset="problem")


def orphan_references(
    products: DataFrame, lines: DataFrame, users: DataFrame
) -> DataFrame:
    """Find product and user ids in ``lines`` with no dimension row, which inner joins drop."""
    orphans = {
        "product": _find_orphan_keys(lines, "product_id", products),
        "user": _find_orphan_keys(lines, "user_id", users),
    }
    return union_with_label(orphans, "kind")


def _find_orphan_keys(
    lines: DataFrame, foreign_key: str, dimension: DataFrame
) -> DataFrame:
    references = lines.select(
        F.col(foreign_key).alias("missing_id"), "cart_id", "quantity", "date"
    )
    dimension_keys = dimension.select(F.col("id").alias("missing_id")).distinct()
    return (
        lookup(
            references.dropna(subset="missing_id"),
            dimension_keys,
            "missing_id",
            "left_anti",
        )
        .groupBy("missing_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("cart_id").alias("n_carts"),
            total("quantity").alias("units"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )

"""User city history (SCD Type 2), which upserts discard, for locating past orders correctly."""

from pyspark.sql import DataFrame

from tillworks.functions.text import normalize_city
from tillworks.operators.dedup import last_per_key
from tillworks.operators.history import build_validity_periods
from tillworks.operators.tables import union_all
from tillworks.plans.cleaning.rules import normalize_users


def build_city_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build validity periods for each user's city. ``users`` must have one row per id.

    A missing city, or a different spelling of the same city, does not start a new period.
    """
    clean_updates = normalize_users(
        last_per_key(updates, ["id", "fetched_at"], ["seq"])
    )
    observations = union_all([users, clean_updates]).withColumn(
        "city", normalize_city("city")
    )
    return build_validity_periods(
        observations.dropna(subset=["id", "city"]), "id", "fetched_at", ["city"]
    )

"""Entry points that run the data quality checks on the tables in a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.tables import union_with_label
from tillworks.plans.cleaning.queries import clean_carts
from tillworks.plans.quality import arrivals, keys, responses
from tillworks.plans.quality.profile import profile_fields
from tillworks.plans.quality.validation import validate, explode_violations
from tillworks.session import new_scratch_path
from tillworks.sources.landing import read_entities, read_landed
from tillworks.sources.locations import read_pages


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each raw product and return the rule violations."""
    return _get_entity_violations(spark, data_dir, "products").drop("n_entries")


def validate_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each raw cart and return the violations with failing entry counts."""
    return _get_entity_violations(spark, data_dir, "carts")


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each raw user and return the rule violations."""
    return _get_entity_violations(spark, data_dir, "users").drop("n_entries")


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate or conflicting product and user ids before cleaning."""
    feeds = {
        name: read_landed(spark, data_dir, f"raw_{name}")
        for name in ("products", "users")
    }
    return union_with_label(
        {name: keys.find_key_violations(df) for name, df in feeds.items()}, "table_name"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and user ids referenced by cart lines but missing from the feeds."""
    return keys.orphan_references(
        read_landed(spark, data_dir, "raw_products"),
        clean_carts(spark, data_dir),
        read_landed(spark, data_dir, "raw_users"),
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and distinct values in every raw feed field except the password."""
    profiles = {
        entity: profile_fields(records.drop("seq", "fetched_at", "password"))
        for entity, records in read_entities(spark, data_dir, "raw").items()
    }
    return union_with_label(profiles, "entity")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types in source payloads, and when each was first and last seen."""
    return responses.detect_schema_drift(read_pages(spark, data_dir))


def fetch_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all landed responses by endpoint, day and outcome."""
    return responses.summarize_fetch_outcomes(read_pages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart ingestion delays by fetch month."""
    return arrivals.late_arrivals(read_landed(spark, data_dir, "raw_carts"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose cart line count is over twice or under half the weekday baseline."""
    return arrivals.volume_anomalies(clean_carts(spark, data_dir))


def _get_entity_violations(
    spark: SparkSession, data_dir: str, entity: str
) -> DataFrame:
    records = read_landed(spark, data_dir, f"raw_{entity}")
    return explode_violations(
        validate(records, entity, new_scratch_path(spark, "validation")).quarantined
    )

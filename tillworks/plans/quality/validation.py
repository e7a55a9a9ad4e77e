"""Record-level validation: check each record against all rules, then accept or quarantine it."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import parse_instant
from tillworks.functions.numbers import non_finite_to_null
from tillworks.functions.pricing import MAX_RATING, price_tier, round_price
from tillworks.functions.text import WHITE_SPACE, is_blank, strip
from tillworks.operators.joins import lookup
from tillworks.sources.folder_table import FolderTable

log = logging.getLogger(__name__)

EMAIL_PATTERN = rf"\A[^@{WHITE_SPACE}]++@[^@{WHITE_SPACE}]++\z"

BROKEN_RULES = "broken_rules"


class Rule(NamedTuple):
    """A named validation rule. Rules on array entries also count the failing entries."""

    name: str
    broken: Column
    n_entries: Column | None = None


class ValidationResult(NamedTuple):
    """The stored outputs of a validation. Quarantined records include a ``broken_rules`` column."""

    accepted: DataFrame
    quarantined: DataFrame


def product_rules() -> list[Rule]:
    """Return rules requiring a title, a category, a price within a tier and an in-range rating."""
    price = non_finite_to_null(F.col("price"))
    rating = non_finite_to_null(F.col("rating.rate"))
    return [
        Rule("blank_title", is_blank("title")),
        Rule("blank_category", is_blank("category")),
        Rule("missing_price", price.isNull()),
        Rule(
            "price_without_tier",
            price.isNotNull() & price_tier(round_price(price)).isNull(),
        ),
        Rule("missing_rating", rating.isNull()),
        Rule("rating_out_of_range", ~rating.between(0, MAX_RATING)),
    ]


def cart_rules() -> list[Rule]:
    """Return rules requiring a user, a date, and entries with a product and a valid quantity.

    Quantities must be positive integers.
    """
    date = F.col("date")

    def build_entry_rule(name: str, is_invalid: Callable[[Column], Column]) -> Rule:
        n_entries = F.array_size(F.filter("products", is_invalid))
        return Rule(name, n_entries > 0, n_entries)

    def has_invalid_quantity(entry: Column) -> Column:
        quantity = non_finite_to_null(entry["quantity"])
        return (quantity <= 0) | (quantity != F.rint(quantity))

    return [
        Rule("missing_user", F.col("userId").isNull()),
        Rule("missing_date", date.isNull()),
        Rule("unreadable_date", date.isNotNull() & parse_instant(date).isNull()),
        Rule("no_entries", F.coalesce(F.array_size("products"), F.lit(0)) == 0),
        build_entry_rule("missing_product", lambda entry: entry["productId"].isNull()),
        build_entry_rule(
            "missing_quantity",
            lambda entry: non_finite_to_null(entry["quantity"]).isNull(),
        ),
        build_entry_rule("bad_quantity", has_invalid_quantity),
    ]


def user_rules() -> list[Rule]:
    """Return rules requiring a valid email, username, first and last name, city and zip code."""
    return [
        Rule("blank_email", is_blank("email")),
        Rule(
            "malformed_email", ~is_blank("email") & ~strip("email").rlike(EMAIL_PATTERN)
        ),
        Rule("blank_username", is_blank("username")),
        Rule("incomplete_name", is_blank("name.firstname") | is_blank("name.lastname")),
        Rule(
            "incomplete_address", is_blank("address.city") | is_blank("address.zipcode")
        ),
    ]


RULES = {"products": product_rules, "carts": cart_rules, "users": user_rules}


def with_broken_rules(records: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add an array of each record's rule violations, including null and duplicate ids."""
    duplicate_ids = (
        records.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("seq").alias("first_seq"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .drop("n_rows")
    )
    id_rules = [
        Rule("missing_id", F.col("id").isNull()),
        Rule("repeated_id", F.col("seq") > F.col("first_seq")),
    ]
    violations = (
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.n_entries).cast("long").alias("n_entries"),
            ),
        )
        for rule in id_rules + rules
    )
    return lookup(records, duplicate_ids, "id").select(
        *records.columns, F.array_compact(F.array(*violations)).alias(BROKEN_RULES)
    )


def validate(records: DataFrame, entity: str, output_dir: str) -> ValidationResult:
    """Validate an entity and overwrite its accepted and quarantined records in ``output_dir``.

    The outputs are two partitions of a single write, so the input is read once and each record is
    in exactly one of them. Passwords are dropped from both.
    """
    validated = with_broken_rules(records.drop("password"), RULES[entity]())
    outcome = F.when(F.array_size(BROKEN_RULES) > 0, "quarantined").otherwise(
        "accepted"
    )
    table = FolderTable(
        records.sparkSession, f"{output_dir}/{entity}", outcome, rebalance=False
    )
    log.info("validated %d %s", table.replace(validated), entity)
    return ValidationResult(
        table.read(["accepted"]).drop(BROKEN_RULES), table.read(["quarantined"])
    )


def explode_violations(quarantined: DataFrame) -> DataFrame:
    """Return one row per quarantined record and violated rule."""
    return quarantined.select("seq", "id", F.inline(BROKEN_RULES)).select(
        "seq", "rule", "id", "n_entries"
    )

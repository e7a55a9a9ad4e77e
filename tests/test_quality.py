"""Tests for validation outputs, schema drift detection and feed profiling."""

import math

from tests.cases import on
from tests.compare import assert_same_rows, collect_rows
from tests.landing import cart, read_landing_rows, page, records, user
from tillworks.functions.nested import iter_leaf_fields
from tillworks.functions.text import WHITE_SPACE
from tillworks.plans.quality.responses import detect_schema_drift
from tillworks.plans.quality.validation import validate, explode_violations
from tillworks.schemas import SOURCE_SCHEMAS


def test_users_are_accepted_or_quarantined_with_password_dropped(spark, tmp_path):
    rows = [user(1, 1), user(2, 1), user(3, None, email="nobody"), user(4, 2)]
    validation = validate(records(spark, "raw_users", rows), "users", str(tmp_path))
    assert_same_rows(validation.accepted.select("seq"), [(1,), (4,)])
    expected_violations = [
        (2, "repeated_id"),
        (3, "missing_id"),
        (3, "malformed_email"),
    ]
    assert_same_rows(
        explode_violations(validation.quarantined).select("seq", "rule"),
        expected_violations,
    )
    assert (
        "password" not in validation.accepted.columns + validation.quarantined.columns
    )


def test_invalid_entries_quarantine_entire_cart(spark, tmp_path):
    carts_df = records(
        spark, "raw_carts", [cart(1, 1, (5, 1.0), None, (6, 0.5), (7, -1.0))]
    )
    validation = validate(carts_df, "carts", str(tmp_path))
    assert validation.accepted.isEmpty()
    assert collect_rows(validation.quarantined.drop("broken_rules")) == collect_rows(
        carts_df
    )
    expected_violations = [
        ("missing_product", 1),
        ("missing_quantity", 1),
        ("bad_quantity", 2),
    ]
    assert_same_rows(
        explode_violations(validation.quarantined).select("rule", "n_entries"),
        expected_violations,
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    body = '[{"id": "1", "id": 1, "Id": "true", "": {"a": 1, "a": 2}, "q\\"": "[]", "n": null}]'
    drift_df = detect_schema_drift(
        records(spark, "api_pages", [page(1, "carts", body)])
    )
    undeclared_fields = [
        ("Id", "string"),
        ("", "object"),
        ('q"', "string"),
        ("n", "null"),
    ]
    assert_same_rows(
        drift_df.select("field", "json_type", "declared"),
        [("id", "number", True), *((*row, False) for row in undeclared_fields)],
    )


@on("feed_profile", "small", "awkward", "empty")
def test_profile_matches_per_field_counts(result, data_dir):
    def get_field_values(rows, path):
        for key in path.split("."):
            rows = [row and row[key] for row in rows]
        return rows

    expected_rows = []
    for entity, schema in SOURCE_SCHEMAS.items():
        rows = read_landing_rows(data_dir, f"raw_{entity}")
        fields = {
            path: get_field_values(rows, path) for path, _ in iter_leaf_fields(schema)
        }
        fields.pop("password", None)
        if entity == "carts":
            entries = [
                entry
                for cart_entries in fields.pop("products")
                for entry in cart_entries or []
            ]
            fields |= {
                f"products.{k}": get_field_values(entries, k)
                for k in ("productId", "quantity")
            }
        for path, values in fields.items():
            non_missing = [
                v
                for v in values
                if isinstance(v, str) or not (v is None or math.isnan(v))
            ]
            n_blank = sum(
                isinstance(v, str) and not v.strip(WHITE_SPACE) for v in non_missing
            )
            counts = (
                len(values),
                len(values) - len(non_missing),
                n_blank,
                len(set(non_missing)),
            )
            expected_rows.append((entity, path, *counts))
    assert_same_rows(result, expected_rows)

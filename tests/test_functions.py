"""The column expressions, at the edges where the obvious Spark call would differ."""

import math
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.landing import table
from tillworks.functions import dates, numbers, pricing, text
from tillworks.functions.hashing import fingerprint


def apply(spark, function, data_type, values):
    rows = table(spark, f"value {data_type}", [(value,) for value in values])
    return [value for (value,) in collect_rows(rows.select(function(F.col("value"))))]


def check(spark, function, data_type, cases):
    assert apply(spark, function, data_type, list(cases)) == list(cases.values())


def test_tiers_include_their_upper_edge_and_nothing_outside(spark):
    tiers = {
        -1.0: None,
        0.0: None,
        0.01: "Budget",
        20.0: "Budget",
        20.01: "Mid",
        50.0: "Mid",
    }
    tiers |= {
        100.0: "Premium",
        999.0: "Luxury",
        999.01: None,
        math.nan: None,
        None: None,
    }
    check(spark, pricing.price_tier, "double", tiers)


def test_tiers_can_be_chosen(spark):
    def halves(price):
        return pricing.price_tier(price, (0, 5, 10), ("low", "high"))

    check(spark, halves, "double", {5.0: "low", 6.0: "high"})
    with pytest.raises(ValueError):
        pricing.price_tier(F.lit(1), (0, 5), ("low", "high"))


def test_prices_round_half_to_even_on_the_scaled_double(spark):
    prices = {
        0.125: 0.12,
        0.545: 0.55,
        1.005: 1.0,
        1.015: 1.01,
        2.675: 2.68,
        20.004: 20.0,
    }
    check(
        spark, pricing.round_price, "double", {**prices, math.inf: None, math.nan: None}
    )


def test_cents_are_exact(spark):
    check(
        spark, pricing.cents, "double", {0.29: 29, 1.15: 115, -4.35: -435, 1e300: None}
    )


def test_only_a_real_rating_of_four_or_more_is_high(spark):
    flags = {3.99: False, 4.0: True, None: False, math.nan: False, math.inf: False}
    check(spark, pricing.high_rated, "double", flags)


def test_quantities_truncate_toward_zero_within_64_bits(spark):
    units = {
        2.7: 2,
        -2.7: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.nan: None,
        None: None,
    }
    check(spark, numbers.truncate, "double", units)


def test_only_decimal_text_is_a_number(spark):
    readable = {"-4.5": -4.5, "1e2": 100.0, ".5": 0.5, "+7.": 7.0}
    unreadable = dict.fromkeys(
        ["$4.99", "4,50", "NaN", "Infinity", "4d", "0x10", "4\n", "", None]
    )
    check(spark, numbers.parse_decimal, "string", readable | unreadable)


def test_whole_numbers_keep_all_64_bits(spark):
    wholes = {
        "12": 12,
        "12.0": 12,
        "9007199254740993": 2**53 + 1,
        "12.5": None,
        "9" * 19: None,
    }
    check(spark, numbers.parse_whole, "string", wholes)


def test_strip_removes_exactly_what_python_calls_space(spark):
    spaces = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert sorted(text.WHITE_SPACE + text.SEPARATORS) == sorted(spaces)
    check(
        spark,
        text.strip,
        "string",
        {f"{spaces}a \t b{spaces}": "a \t b", "\u200bx": "\u200bx"},
    )


def test_labels_count_code_points_and_always_get_their_suffix(spark):
    def label(title):
        return text.truncate_label(title, suffix="...")

    herb = "\U0001f33f"
    check(
        spark,
        label,
        "string",
        {"Mug": "Mug...", herb * 31: herb * 30 + "...", None: None},
    )


def test_dollars_have_two_decimals_and_no_separators(spark):
    shown = {
        0.125: "$0.12",
        2.675: "$2.67",
        1234567.5: "$1234567.50",
        -3.0: "$-3.00",
        None: None,
    }
    check(spark, text.dollars, "double", shown)


def test_instants_need_a_full_possible_date_with_a_zone(spark_at_scale):
    readable = {
        "2024-02-29T10:00:00Z": datetime(2024, 2, 29, 10, tzinfo=UTC),
        "2024-03-01T00:00:00.000001+05:30": datetime(
            2024, 2, 29, 18, 30, 0, 1, tzinfo=UTC
        ),
    }
    unreadable = [
        "2023-02-29T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:60Z",
    ]
    unreadable += [
        "2024-01-01 10:00:00Z",
        "2024-01-01",
        "0000-01-01T00:00:00Z",
        "now",
        "",
    ]
    check(
        spark_at_scale,
        dates.parse_instant,
        "string",
        readable | dict.fromkeys(unreadable),
    )


def test_calendar_units_are_utc_in_any_session_and_before_1970(spark_at_scale):
    def units(instant):
        parts = (dates.utc_hour, dates.utc_day, dates.utc_month, dates.month_label)
        return F.struct(*(part(instant).alias(part.__name__) for part in parts))

    before_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    (found,) = apply(spark_at_scale, units, "timestamp", [before_epoch])
    assert found == {
        "utc_hour": datetime(1969, 12, 31, 23, tzinfo=UTC),
        "utc_day": date(1969, 12, 31),
        "utc_month": date(1969, 12, 1),
        "month_label": "1969-12",
    }


def test_fingerprints_tell_apart_exactly_the_unequal_records(spark):
    different = [
        (None, None),
        ("", None),
        (None, []),
        (None, [None]),
        (None, [math.nan]),
    ]
    different += [(None, [0.0]), (None, [1.0, 2.0]), (None, [2.0, 1.0])]
    rows = table(
        spark, "a string, b array<double>", [*different, *different, (None, [-0.0])]
    )
    assert rows.select(fingerprint(rows.schema)).distinct().count() == len(different)

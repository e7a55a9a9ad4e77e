"""Tests for direct, staged and streaming loads: output rows, side outputs and failure handling."""

import json
import math

import pytest

from tests import plain
from tests.cases import on
from tests.compare import assert_same_rows, expected, collect_rows, run_sql
from tests.landing import (
    PASSWORD,
    START,
    at,
    cart,
    write_landing_tables,
    read_landing_rows,
    page,
    product,
    records,
    user,
)
from tillworks.plans.cleaning.rules import clean_all
from tillworks.plans.etl import queries, stages
from tillworks.plans.etl.cells import CHECKED_COLUMNS
from tillworks.plans.etl.new_columns import column_names
from tillworks.plans.etl.reconcile import reconcile
from tillworks.schemas import CLEAN_SCHEMAS, ENTITIES, PAGE_ORDER_SCHEMA, SOURCE_SCHEMAS
from tillworks.sources.landing import read_entities
from tillworks.sources.snapshots import restore_snapshot

DATASETS = ("small", "awkward", "empty")


@pytest.fixture
def source(tmp_path):
    pages = [
        page(
            1, "products", [product(0, 1), product(0, 1, title="again"), product(0, 2)]
        ),
        page(2, "carts", [cart(0, 1, (1, 2.0), (2, 1.0), None), cart(0, 2)]),
        page(3, "users", [user(0, 1)]),
        # A response truncated in the middle of a dummy password.
        page(
            4,
            "users",
            f'[{{"id": 2, "password": "{PASSWORD}"}}, {{"password": "{PASSWORD}',
        ),
    ]
    return write_landing_tables(tmp_path / "landing", api_pages=pages)


def new_fields_by_stage(data_dir):
    def serialize(value):
        compact_json = json.dumps(value, separators=",:", ensure_ascii=False)
        return value if isinstance(value, str) else compact_json

    rows = []
    for entity, feed in plain.read_page_feeds(data_dir).items():
        seen_ids, known_columns = set(), {
            name.lower() for name in SOURCE_SCHEMAS[entity].names
        }
        known_columns |= (
            set() if entity == "carts" else set(CLEAN_SCHEMAS[entity].names)
        )
        for record in feed:
            is_loaded = entity == "users" or (
                entity == "products" and record.get("id") not in seen_ids
            )
            seen_ids.add(record.get("id"))
            rows += [
                (
                    stage,
                    entity,
                    record.get("id"),
                    key + "_2" * (key in PAGE_ORDER_SCHEMA.names),
                    serialize(value),
                )
                for stage in (
                    ["snapshot", "export", "warehouse"] if is_loaded else ["snapshot"]
                )
                for key, value in record.items()
                if key.lower() not in known_columns and value not in (None, "")
            ]
    return rows


@on("staged_new_fields", *DATASETS)
def test_new_fields_propagate_to_every_stage(result, data_dir):
    assert_same_rows(result, new_fields_by_stage(data_dir))


def test_new_fields_with_arbitrary_names_and_values_round_trip(spark, tmp_path):
    fields = {
        "seq": "x",
        "cells": False,
        "unreadable": 0,
        "new_fields": [],
        "entity": "",
    }
    fields |= {
        'a.b `c`,"d"': {"z": [1, None], "a": " é"},
        "note": ' two\r\n"lines"\\ ',
        "no": None,
    }
    body = json.dumps(
        [{"id": i, "fetched_at": n, **fields} for n, i in enumerate([1, 1, None])]
    )
    pages = [page(i, entity, body) for i, entity in enumerate(ENTITIES)]
    source = write_landing_tables(tmp_path, api_pages=pages)
    assert_same_rows(
        queries.staged_new_fields(spark, source), new_fields_by_stage(source)
    )


@on("csv_handoff", *DATASETS)
def test_csv_handoff_contains_only_latest_export(result, data_dir):
    expected_rows = []
    for entity in ENTITIES:
        raw = run_sql(data_dir, f"FROM raw_{entity}")
        clean = expected(data_dir, f"clean_{entity}")
        expected_rows.append(
            (f"clean_{entity}", "loaded_at", clean.num_rows, clean.num_rows, None)
        )
        for location, table in {f"raw_{entity}": raw, f"clean_{entity}": clean}.items():
            for name, values in table.to_pydict().items():
                non_empty = [
                    value
                    for value in values
                    if value not in (None, "") and value == value
                ]
                n_chars = (
                    sum(map(len, non_empty)) if table[name].type == "string" else None
                )
                expected_rows.append(
                    (location, name, len(values), len(non_empty), n_chars)
                )
    assert_same_rows(result, expected_rows)


def test_suffixed_column_names_do_not_collide_with_existing_keys():
    assert column_names(["a", "A", "a_2", ""]) == {
        "": "_2",
        "A": "A",
        "a": "a_3",
        "a_2": "a_2",
    }


def test_external_snapshots_are_read_in_file_order(spark, tmp_path):
    # Hand-written files with synthetic data and no sequence column.
    files = {
        "products": "id,title,price,description,category,image,rating\n"
        "1,First ,$4,,Toys,,\"{'rate': 3, 'count': 8}\"\n1,Second,5,,toys,,\n",
        "carts": "id,userId,date,products,__v\n1,1,2024-03-01T00:00:00.000Z,[{'productId': 1}],0\n",
        "users": "address,id,email,username,password,name,phone,__v\n"
        f"\"{{'city': 'Kilnby',\",1,A@shop.example,a,{PASSWORD},,555,0\n",
    }
    for entity, text in files.items():
        (tmp_path / f"raw_{entity}.csv").write_text(text)
    export_dir = tmp_path / "exports"
    assert stages.run_transform(spark, str(tmp_path), str(export_dir)) == dict.fromkeys(
        ENTITIES, 1
    )

    products_df = stages.read_exports(spark, str(export_dir))["products"]
    assert collect_rows(products_df.select("title", "price", "rating_rate")) == [
        ("First", None, 3.0)
    ]
    exported_text = "".join(path.read_text() for path in export_dir.rglob("part-*.csv"))
    assert (
        "products,1,1,price,$4\n" in exported_text
        and "users,1,1,address," in exported_text
    )
    assert PASSWORD not in exported_text


def test_external_exports_are_loaded_with_correct_types(spark, tmp_path, warehouse):
    # Hand-written files with synthetic data, CRLF line endings and alternative value formats.
    files = {
        "products": [
            "id,title,price,category,description,image,rating_rate,rating_count,price_tier,"
            "high_rated,loaded_at",
            '1,NA,9.5,toys,"Red, small",,4.1,7,Budget,True,2024-03-01 00:00:00.000001',
        ],
        "carts": [
            "cart_id,user_id,date,product_id,quantity,loaded_at",
            "1,2,2024-03-01 01:00:00+01:00,3,4,2024-03-01 00:00:00.000001",
        ],
        "users": [
            "id,email,username,password,phone,full_name,city,zipcode,loaded_at",
            f"2,,a,{PASSWORD},,A B,Kilnby,01234,2024-03-01 00:00:00.000001",
        ],
    }
    for entity, lines in files.items():
        (tmp_path / f"clean_{entity}.csv").write_bytes(
            "\r\n".join([*lines, ""]).encode()
        )
    stages.run_load(spark, str(tmp_path), warehouse.root)

    loaded_at = at(microseconds=1)
    assert {name: collect_rows(df) for name, df in warehouse.read_tables().items()} == {
        "products": [
            (
                1,
                "NA",
                9.5,
                "Red, small",
                "toys",
                None,
                4.1,
                7,
                "Budget",
                True,
                loaded_at,
            )
        ],
        "carts": [(1, 2, START, 3, 4, loaded_at)],
        "users": [(2, None, "a", None, "A B", "Kilnby", "01234", loaded_at)],
    }


def test_reconcile_detects_duplicates_and_microsecond_diffs_but_ignores_load_times(
    spark,
):
    def load(*carts):
        feeds = {"products": [product(1, 1)], "carts": carts, "users": []}
        return clean_all(
            {name: records(spark, f"raw_{name}", feeds[name]) for name in feeds}
        )

    base_cart = cart(1, 1, (5, 1.0))
    later_cart = cart(1, 1, (5, 1.0), date="2024-03-01T10:00:00.000001Z")
    expected_rows = [("products", 1, 0, 0), ("carts", 1, 2, 1), ("users", 0, 0, 0)]
    assert_same_rows(
        reconcile(load(base_cart, base_cart, base_cart), load(base_cart, later_cart)),
        expected_rows,
    )


def test_snapshot_restores_every_value(spark_at_scale, shops, tmp_path):
    def nan_to_none(value):
        if isinstance(value, dict):
            return {key: nan_to_none(item) for key, item in value.items()}
        if isinstance(value, list):
            return [nan_to_none(item) for item in value]
        return None if isinstance(value, float) and math.isnan(value) else value

    feeds = read_entities(spark_at_scale, shops["awkward"], "raw")
    stages.write_snapshots(spark_at_scale, feeds, str(tmp_path))
    for entity, original_df in feeds.items():
        expected_rows = [
            [None if v == "" else nan_to_none(v) for v in row]
            for row in collect_rows(original_df)
        ]
        restored_df = restore_snapshot(
            spark_at_scale, str(tmp_path), entity, original_df.schema
        )
        assert_same_rows(restored_df, expected_rows)


@on("decode_nested_cells", *DATASETS)
def test_nested_cells_are_flattened_to_leaf_values(result, data_dir):
    def iter_leaves(value, path):
        if isinstance(value, dict | list):
            for key, item in (
                value.items() if isinstance(value, dict) else enumerate(value, 1)
            ):
                yield from iter_leaves(item, f"{path}.{key}")
        elif isinstance(value, str):
            yield path, value, None, True
        elif value is not None:
            yield path, None, float(value), True

    expected_rows = []
    for entity, columns in plain.NESTED_CELLS.items():
        for row in read_landing_rows(data_dir, f"snapshot_{entity}"):
            for name in filter(row.get, columns):
                value = plain.parse_literal(row[name], name)
                leaves = (
                    [(name, None, None, False)]
                    if value is None
                    else iter_leaves(value, name)
                )
                expected_rows += [(entity, row["seq"], *leaf) for leaf in leaves]
    assert_same_rows(result, expected_rows)


@on("decode_nested", "awkward")
def test_parsed_ratings_match_source_cells(result, data_dir):
    expected_rows = []
    for row in read_landing_rows(data_dir, "snapshot_products"):
        rating = plain.parse_literal(row["rating"], "rating") or {}
        expected_rows.append(
            (row["seq"], row["rating"], rating.get("rate"), rating.get("count"))
        )
    assert_same_rows(result, expected_rows)


@on("strict_transform_gate", *DATASETS)
def test_strict_transform_counts_every_malformed_cell(result, data_dir):
    def is_malformed(cell, name):
        parser = {"price": plain.number, "date": plain.instant}.get(name)
        return (parser(cell) if parser else plain.parse_literal(cell, name)) is None

    expected_rows = []
    for entity, columns in CHECKED_COLUMNS.items():
        for name in columns:
            non_empty = [
                row
                for row in read_landing_rows(data_dir, f"snapshot_{entity}")
                if row[name]
            ]
            malformed = [
                row["seq"] for row in non_empty if is_malformed(row[name], name)
            ]
            expected_rows.append(
                (
                    entity,
                    name,
                    len(non_empty),
                    len(malformed),
                    min(malformed, default=None),
                )
            )
    published = not any(row[3] for row in expected_rows)
    assert_same_rows(result, [(*row, published) for row in expected_rows])


def test_failed_validation_leaves_existing_exports_unchanged(spark, tmp_path):
    def try_publish(price):
        rows = {
            "products": [product(1, 1, price=price, rating=None)],
            "carts": [],
            "users": [],
        }
        snapshots = {
            name: records(spark, f"snapshot_{name}", rows[name]) for name in ENTITIES
        }
        return stages.run_strict_transform(spark, snapshots, str(tmp_path)).published

    assert try_publish("4.50")
    files = sorted(tmp_path.rglob("*"))
    assert not try_publish("4,50")
    assert sorted(tmp_path.rglob("*")) == files
    exported_df = stages.read_exports(spark, str(tmp_path))["products"]
    assert collect_rows(exported_df.select("price")) == [(4.5,)]

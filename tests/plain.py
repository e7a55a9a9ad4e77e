"""Row-by-row Python reference implementation of the load rules, used to verify the Spark jobs."""

import ast
import json
import math
import re
from datetime import UTC, datetime

from tests.landing import read_landing_rows
from tillworks.schemas import CLEAN_SCHEMAS, ENTITIES

NESTED_CELLS = {
    "products": ["rating"],
    "carts": ["products"],
    "users": ["address", "name"],
}
STACKED_COLUMNS = list(
    dict.fromkeys(
        name
        for schema in CLEAN_SCHEMAS.values()
        for name in schema.names
        if name != "loaded_at"
    )
)


def parse_page_records(body: str | None) -> list[dict] | None:
    """Parse a response body as a JSON array of objects, or return None if it is invalid."""
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    is_valid = isinstance(value, list) and all(isinstance(item, dict) for item in value)
    return value if is_valid else None


def read_page_feeds(data_dir: str) -> dict[str, list[dict]]:
    """Read each entity's records from the landed API pages, in feed order."""
    pages = sorted(
        read_landing_rows(data_dir, "api_pages"), key=lambda page: page["page_id"]
    )
    return {
        entity: [
            record
            for page in pages
            if page["endpoint"] == entity
            for record in parse_page_records(page["body"]) or []
        ]
        for entity in ENTITIES
    }


def read_snapshot_feeds(data_dir: str) -> dict[str, list[dict]]:
    """Read each entity's snapshot records in feed order, parsing nested columns."""
    return {
        entity: [
            {
                **row,
                **{
                    name: parse_literal(row[name], name)
                    for name in NESTED_CELLS[entity]
                },
            }
            for row in sorted(
                read_landing_rows(data_dir, f"snapshot_{entity}"),
                key=lambda r: r["seq"],
            )
        ]
        for entity in ENTITIES
    }


def parse_literal(cell: str | None, column: str) -> dict | list | None:
    """Parse a nested cell as a Python literal, or return None if it is invalid for the column."""
    try:
        value = ast.literal_eval(cell or "")
    except (SyntaxError, ValueError):
        return None
    if column != "products":
        return value if isinstance(value, dict) else None
    is_list = isinstance(value, list) and all(
        isinstance(item, dict | None) for item in value
    )
    return value if is_list else None


def number(value: object) -> float | None:
    """Convert a number or decimal string to a finite float, or return None."""
    try:
        result = float(value) if re.fullmatch(r"[-+.\deE]+", str(value)) else math.nan
    except ValueError:
        return None
    return result if math.isfinite(result) else None


def instant(text: str | None) -> datetime | None:
    """Parse a cart's ISO 8601 timestamp into a UTC datetime, or return None if it is invalid."""
    if not re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", text or ""):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC)
    except ValueError:
        return None


def build_warehouse_rows(
    feeds: dict[str, list[dict]], csv_round_trip: bool = False
) -> list[tuple]:
    """Return the union of the three clean tables. A CSV round trip turns empty strings to null."""
    products_by_id = {}
    for record in feeds["products"]:
        products_by_id.setdefault(record.get("id"), record)
    tables = {
        "products": map(_clean_product, products_by_id.values()),
        "carts": (
            _line(cart, item or {})
            for cart in feeds["carts"]
            for item in cart.get("products") or []
        ),
        "users": map(_clean_user, feeds["users"]),
    }
    rows = [
        (
            name,
            *(
                row.get(column) if column in CLEAN_SCHEMAS[name].names else None
                for column in STACKED_COLUMNS
            ),
        )
        for name, table in tables.items()
        for row in table
    ]
    return [
        tuple(None if csv_round_trip and value == "" else value for value in row)
        for row in rows
    ]


def _strip_text(text: str | None, lower: bool = False) -> str | None:
    return text and (text.lower() if lower else text).strip()


def _clean_product(record: dict) -> dict:
    rating, price = record.get("rating") or {}, number(record.get("price"))
    price = price and round(price * 100) / 100
    tier_limits = {"Budget": 20, "Mid": 50, "Premium": 100, "Luxury": 999}
    return {
        **record,
        "title": _strip_text(record.get("title")),
        "category": _strip_text(record.get("category"), lower=True),
        "price": price,
        "rating_rate": number(rating.get("rate")),
        "rating_count": rating.get("count"),
        "price_tier": next(
            (
                tier
                for tier, max_price in tier_limits.items()
                if 0 < (price or 0) <= max_price
            ),
            None,
        ),
        "high_rated": (number(rating.get("rate")) or 0) >= 4,
    }


def _line(cart: dict, item: dict) -> dict:
    quantity = number(item.get("quantity"))
    return {
        "cart_id": cart.get("id"),
        "user_id": cart.get("userId"),
        "date": instant(cart.get("date")),
        "product_id": item.get("productId"),
        "quantity": (
            None if quantity is None or abs(quantity) >= 2**63 else int(quantity)
        ),
    }


def _clean_user(record: dict) -> dict:
    name_parts = [
        (record.get("name") or {}).get(part) for part in ("firstname", "lastname")
    ]
    return {
        **record,
        **(record.get("address") or {}),
        "email": _strip_text(record.get("email"), lower=True),
        "username": _strip_text(record.get("username")),
        "full_name": None if None in name_parts else " ".join(name_parts),
    }

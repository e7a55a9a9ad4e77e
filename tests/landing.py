"""Record factories and landing table helpers. All names, contacts and passwords are synthetic."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.operators.tables import create_metrics_table
from tillworks.schemas import LANDING_SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)

# Dummy password used only in tests.
PASSWORD = "made-up-secret"


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (2024-03-01 UTC)."""
    return START + timedelta(**offset)


def product(seq: int, id: int | None, **fields) -> dict:
    """Build a valid product record, with optional field overrides."""
    return {
        "seq": seq,
        "id": id,
        "title": f"Mug {id}",
        "price": 12.5,
        "description": "Holds tea.",
        "category": "kitchen",
        "image": f"https://shop.example/{id}.png",
        "rating": {"rate": 4.0, "count": 10},
        "fetched_at": START,
        **fields,
    }


def cart(
    seq: int,
    id: int | None,
    *line_items: tuple | None,
    version: int | None = 0,
    **fields,
) -> dict:
    """Build a valid cart record from (product id, quantity) pairs, with optional overrides."""
    return {
        "seq": seq,
        "id": id,
        "userId": 1,
        "date": "2024-03-01T10:00:00.000Z",
        "products": [
            item and {"productId": item[0], "quantity": item[1]} for item in line_items
        ],
        "__v": version,
        "fetched_at": START,
        **fields,
    }


def address(**fields) -> dict:
    """Build a valid address, with optional field overrides."""
    return {
        "geolocation": {"lat": "-01.50", "long": "20.00"},
        "city": "Kilnby",
        "street": "Mill Row",
        "number": 7,
        "zipcode": "01234",
        **fields,
    }


def user(seq: int, id: int | None, **fields) -> dict:
    """Build a valid user record, with optional field overrides."""
    return {
        "seq": seq,
        "address": address(),
        "id": id,
        "email": f"user{id}@shop.example",
        "username": f"user{id}",
        "password": PASSWORD,
        "name": {"firstname": "Ada", "lastname": "Quill"},
        "phone": f"555-{id}",
        "__v": 0,
        "fetched_at": START,
        **fields,
    }


def page(page_id: int, endpoint: str, body: list | str | None, **fields) -> dict:
    """Build an API response from raw text, or from records serialized without landing columns."""
    if isinstance(body, list):
        landing_columns = ("seq", "fetched_at")
        body = json.dumps(
            [{k: v for k, v in r.items() if k not in landing_columns} for r in body]
        )
    return {
        "page_id": page_id,
        "endpoint": endpoint,
        "fetched_at": at(hours=page_id),
        "status": 200,
        "body": body,
        **fields,
    }


def write_landing_tables(
    data_dir: Path | str, files: int = 1, **tables: Sequence[dict]
) -> str:
    """Append rows to each named landing table, split round-robin across ``files`` new files."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            file_index = len(list(table_dir.iterdir()))
            pq.write_table(
                _to_arrow_table(name, rows[part::files]),
                table_dir / f"part-{file_index:03d}.parquet",
            )
    return str(data_dir)


def read_landing_rows(data_dir: str, name: str) -> list[dict]:
    """Read a landing table's rows without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def records(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named landing table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows), LANDING_SCHEMAS[name])


def table(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_metrics_table(spark, rows, StructType.fromDDL(schema_ddl))


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(LANDING_SCHEMAS[name]))

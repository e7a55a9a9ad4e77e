"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.landing import table
from tillworks.llm.corpus import SCHEMAS

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi yo zu ür él an st".split()
)

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "row",
        "count",
        "n",
        "group",
        "limits",
        "shingle",
        "position",
        "line",
        "dropped",
    ),
    *(
        "fingerprint",
        "stays",
        "spans",
        "rule",
        "start",
        "content",
        "payload",
        "original",
        "place",
    ),
    *("_slot", "_bits", "_salt", "_hash", "a.b c"),
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return table(
        spark, SCHEMAS["documents"], [_make_document_row(*row) for row in rows]
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, plus a map column, which Spark cannot hash."""
    extra_columns = {
        name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in every column, blank and long texts, duplicate rows and ids."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two WORDS", None, None),
        (None, generate_text("unnamed", 80)),
        (None, None, None, None),
        (6, generate_text("twice", 70)),
        (6, generate_text("twice", 70)),
        (6, generate_text("twice", 70), "de", "other"),
        (6, generate_text("same id", 70)),
        (-7, "İstanbul ẞ 日本語 😀😀 \xa0   ▁ \x00 <s> é\r\n\r\n# a | b"),
        (8, "\n".join(generate_text(("long", i), 40) for i in range(1_000))),
        (9, "x" * 100_000),
        (2**63 - 1, "spam and eggs " * 5_000),
    ]
    return [_make_document_row(*row) for row in rows]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema_ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_corpus_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table without Spark."""
    rows = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    return [tuple(row[column] for column in columns) for row in rows]


def _make_document_row(doc_id, text, lang="en", source="web", n_chars=None) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)

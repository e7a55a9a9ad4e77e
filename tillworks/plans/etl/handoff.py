"""Export the raw and clean tables as plain CSV for downstream tools, and audit the output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.numbers import total
from tillworks.plans.cleaning.rules import clean_all
from tillworks.schemas import STRING, record
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.snapshots import encode_cells


def deliver_csv(
    spark: SparkSession, feeds: Mapping[str, DataFrame], paths: Mapping[str, str]
) -> dict[str, int]:
    """Overwrite the CSV exports at the paths keyed by ``raw_<entity>`` and ``clean_<entity>``.

    Raw exports keep all feed columns, with nested values as strings. Returns row counts per table.
    """
    tables = {f"raw_{entity}": encode_cells(df) for entity, df in feeds.items()}
    tables |= {f"clean_{entity}": df for entity, df in clean_all(feeds).items()}
    return run_concurrently(
        spark, lambda name: write_csv(tables[name], paths[name]), tables
    )


def audit_delivery(
    spark: SparkSession, path: str, source_schema: StructType
) -> DataFrame:
    """Profile each column of an export, reading it back using only its path and CSV dialect.

    Reports row and non-null counts, plus total characters for string columns in ``source_schema``.
    """

    def build_metrics(name: str) -> list:
        n_chars = F.when(
            F.lit(source_schema[name].dataType == STRING), total(F.length(name))
        )
        return [F.lit(name), F.count("*"), F.count(name), n_chars]

    df = read_csv(spark, path, record())
    stats = df.agg(
        F.array(*(F.struct(*build_metrics(name)) for name in df.columns)).alias("all")
    )
    return stats.select(F.inline("all")).toDF(
        "column_name", "n_rows", "n_filled", "n_chars"
    )

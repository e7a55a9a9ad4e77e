"""Landing zone readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.schemas import ENTITIES, LANDING_SCHEMAS
from tillworks.sources.storage import Location


def landed_path(data_dir: str, table: str) -> str:
    """Return the path of a landed table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(
        landed_path(data_dir, table)
    )


def read_entities(
    spark: SparkSession, data_dir: str, layer: str
) -> dict[str, DataFrame]:
    """Read the product, cart and user tables of the ``raw`` or ``snapshot`` layer, by entity."""
    return {
        entity: read_landed(spark, data_dir, f"{layer}_{entity}") for entity in ENTITIES
    }


def read_updates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the refetched product, cart and user records, by entity."""
    tables = {entity: f"{entity.removesuffix('s')}_updates" for entity in ENTITIES}
    return {
        entity: read_landed(spark, data_dir, table) for entity, table in tables.items()
    }


def stream_landed(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a landed table as a stream that picks up new files in its directory."""
    path = landed_path(data_dir, table)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = landed_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(LANDING_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, the source skips files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)

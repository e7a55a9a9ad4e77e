"""Read and write CSV files with a header, RFC 4180 quoting and empty fields for nulls."""

import csv
import io
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.dates import MICROSECOND_FORMAT
from tillworks.operators.lineage import observe
from tillworks.schemas import STRING, field_types, record
from tillworks.sources.storage import Location

DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# An explicit separator disables auto-detection, which rewrites line endings in quoted values.
LINE_SEP_OPTIONS = {"lineSep": "\n"}

WRITE_OPTIONS = {
    **DIALECT,
    **LINE_SEP_OPTIONS,
    "emptyValue": "",
    "timestampFormat": MICROSECOND_FORMAT,
    # Cap the file size because a multiline CSV file is not splittable and is read by one task.
    "maxRecordsPerFile": 1_000_000,
}

READ_OPTIONS = {**DIALECT, "mode": "FAILFAST", "enforceSchema": False}

PART_FILE_PATTERN = re.compile(r"part-\d{6,}\.csv")


def write_csv(df: DataFrame, path: str) -> int:
    """Replace the CSV part files in ``path`` with the rows of ``df`` and return the row count.

    Unlike Spark's ``overwrite``, this never clears the directory, so a failed job or mistyped path
    cannot lose data: a directory containing other files is rejected. All rows are staged before
    the numbered part files are replaced, and stale part files are truncated to just a header.
    """
    output_dir = Location(df.sparkSession, path)
    existing_files = [
        name for name in output_dir.names("*") if not name.startswith(("_", "."))
    ]
    if output_dir.is_file() or not all(
        map(PART_FILE_PATTERN.fullmatch, existing_files)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier delivery")
    df, observation = observe(df, n_rows=F.count("*"))
    with output_dir.draft_folder() as staging_dir:
        df.write.options(**WRITE_OPTIONS).csv(staging_dir.path)
        part_files = {
            f"part-{i:06d}.csv": name
            for i, name in enumerate(staging_dir.names("part-*"))
        }
        for name, staged_name in part_files.items():
            output_dir.child(name).take_content(staging_dir.child(staged_name))
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    for name in set(existing_files) - set(part_files):
        output_dir.child(name).write_text(header.getvalue())
    return observation.get["n_rows"]


def read_csv(
    spark: SparkSession,
    path: str,
    required_schema: StructType,
    *optional_schemas: StructType,
) -> DataFrame:
    """Read a CSV file or directory, including files written by other tools.

    Columns are matched to their declared types by name, regardless of header order. Types come
    from ``required_schema`` and the first of ``optional_schemas`` whose columns are all present;
    other columns are strings. A missing required column or a type mismatch raises an error.
    """
    line_sep_options = LINE_SEP_OPTIONS
    header = (
        spark.read.options(**DIALECT, **line_sep_options, multiLine=True)
        .csv(path)
        .columns
    )
    if any("\r" in name for name in header):
        line_sep_options = {}
        header = spark.read.options(**DIALECT, multiLine=True).csv(path).columns
    missing_columns = [name for name in required_schema.names if name not in header]
    if missing_columns:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")

    optional_schema = next(
        (s for s in optional_schemas if set(s.names) <= set(header)), record()
    )
    declared_types = {**field_types(optional_schema), **field_types(required_schema)}
    schema = record(**{name: declared_types.get(name, STRING) for name in header})
    # Without string columns no value can span lines, so Spark can split the files.
    multiline = STRING in field_types(schema).values()
    return spark.read.options(
        **READ_OPTIONS, **line_sep_options, multiLine=multiline
    ).csv(path, schema)

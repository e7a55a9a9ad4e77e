"""Hash functions for comparing records without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.dates import MICROSECOND_FORMAT
from tillworks.functions.nested import convert_leaves
from tillworks.schemas import DOUBLE


def digest(text: Column | str) -> Column:
    """Return the text's binary SHA-256 hash. Collision risk is negligible at any table size."""
    return F.unhex(F.sha2(text, 256))


def fingerprint(schema: StructType) -> Column:
    """Hash the columns in ``schema`` so that row hashes match exactly when all values match.

    Null equals null, NaN equals NaN, and arrays are compared element by element.
    """
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would serialize differently.
    values = convert_leaves(
        F.struct(*schema.names), schema, {DOUBLE: lambda number: number + 0.0}
    )
    return digest(
        F.to_json(values, {"timestampFormat": MICROSECOND_FORMAT, "timeZone": "UTC"})
    )

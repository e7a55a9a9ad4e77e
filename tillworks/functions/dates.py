"""Timestamp and UTC date helpers that use epoch offsets to ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS

ISO_INSTANT = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)

MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

UNKNOWN_MONTH = "unknown"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset; null for other formats or invalid dates."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the number of periods since the epoch, rounded down (negative before 1970)."""
    micros = F.unix_micros(instant)
    return F.call_function(
        "div", micros - F.pmod(micros, period_micros), F.lit(period_micros)
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_number(instant, HOUR_MICROS) * HOUR_MICROS)


def utc_day(instant: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(instant, DAY_MICROS).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")


def month_label(instant: Column | str) -> Column:
    """Format the timestamp's UTC month as ``YYYY-MM``, or return ``unknown`` for null."""
    return F.coalesce(
        F.substring_index(utc_day(instant).cast("string"), "-", 2), F.lit(UNKNOWN_MONTH)
    )

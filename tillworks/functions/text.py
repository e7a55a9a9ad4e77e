"""Text cleaning and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The ASCII file, group, record and unit separators, which are also trimmed during cleaning.
SEPARATORS = "\x1c\x1d\x1e\x1f"

CHART_TITLE_LENGTH = 30


def strip(text: Column | str, padding: str = WHITE_SPACE + SEPARATORS) -> Column:
    """Trim ``padding`` characters from both ends. Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(padding))


def normalize(text: Column | str) -> Column:
    """Trim and lowercase text so that variants of a category or email address compare equal."""
    return F.lower(strip(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return F.coalesce(strip(text, WHITE_SPACE) == "", F.lit(True))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_city(text: Column | str) -> Column:
    """Trim and lowercase a city name for comparison in reports; null if blank."""
    return empty_to_null(F.lower(strip(text, WHITE_SPACE)))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space; null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def truncate_label(
    text: Column | str, length: int = CHART_TITLE_LENGTH, suffix: str = ""
) -> Column:
    """Truncate a chart label to ``length`` code points and always append ``suffix``."""
    return F.concat(F.substring(text, 1, length), F.lit(suffix))


def dollars(amount: Column | str) -> Column:
    """Format an amount in dollars, such as ``$1234.50``, preserving nulls."""
    return F.concat(F.lit("$"), F.translate(F.format_number(amount, 2), ",", ""))


def words(text: Column | str) -> Column:
    """Return the text's distinct lowercase alphanumeric tokens, or an empty array for null."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{N}]+"), 0)
    )

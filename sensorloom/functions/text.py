"""String matching and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.columns import column

UNKNOWN = "Unknown"


def to_display_string(value: str | Column) -> Column:
    """Cast to string for display, rendering null as 'null'."""
    return F.coalesce(column(value).cast("string"), F.lit("null"))


def contains_text(value: str | Column, substring: str) -> Column:
    """Check whether the value's display string contains the literal ``substring``, ignoring case."""
    return F.lower(to_display_string(value)).contains(F.lower(F.lit(substring)))


def fill_unknown(value: str | Column) -> Column:
    return F.coalesce(column(value), F.lit(UNKNOWN))


def shortened(value: str | Column, width: int = 50) -> Column:
    """Truncate text to at most ``width`` code points, ending in '...' if truncated."""
    text = column(value)
    return F.when(
        F.length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    ).otherwise(text)


def words(value: str | Column) -> Column:
    """Tokenize text into lowercase words, defined as maximal runs of Unicode letters."""
    return F.transform(
        F.regexp_extract_all(column(value), F.lit(r"\p{L}+"), 0), F.lower
    )

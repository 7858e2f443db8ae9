"""Missing-value handling for raw tables."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from sensorloom.functions.columns import column
from sensorloom.functions.numeric import is_finite
from sensorloom.functions.text import fill_unknown


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or non-finite value in any ``subset`` column (all columns by default)."""

    def has_value(name: str) -> Column:
        is_floating = isinstance(df.schema[name].dataType, DoubleType | FloatType)
        return is_finite(name) if is_floating else column(name).isNotNull()

    return df.filter(
        reduce(
            operator.and_,
            map(has_value, df.columns if subset is None else subset),
            F.lit(True),
        )
    )


def fill_text(df: DataFrame, exclude: Iterable[str | None] = ()) -> DataFrame:
    """Fill nulls in string columns with 'Unknown'. Empty strings are left unchanged."""
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    } - set(exclude)
    return df.withColumns({name: fill_unknown(name) for name in string_cols})

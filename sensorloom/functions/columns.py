"""Column name and type helpers. Sensor exports use names such as ``PM2.5`` and ``Humidity[%]``, which need quoting."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

TIME_TYPES = (TimestampType, TimestampNTZType, DateType)

# Common names for the event time column in sensor exports.
TIME_COLUMN_NAMES = ("date", "timestamp", "time", "ds", "dateissuedutc", "datetime")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: str | Column) -> Column:
    """Reference a top-level column by name, treating dots literally. A Column is returned unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def columns(names: Iterable[str | Column]) -> list[Column]:
    return [column(name) for name in names]


def with_expensive_columns(
    df: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown inlines a column's expression into any filter that references it. Spark cannot push such a
    filter below a generator, so the columns are passed through a single-row generator as an optimizer barrier.
    """
    struct_df = df.withColumn(
        "_costly", F.struct(*[expr.alias(name) for name, expr in new_columns.items()])
    )
    return (
        struct_df.drop(*new_columns)
        .select("*", F.inline(F.array("_costly")))
        .drop("_costly")
    )


def classify_data_type(data_type: DataType) -> str:
    """Classify a declared type as 'numeric', 'time' or 'other'. Booleans are 'other'; epoch values are 'numeric'."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "time" if isinstance(data_type, TIME_TYPES) else "other"


def implied_task(data_type: DataType) -> str:
    """Infer the ML task (regression or classification) from the target's data type."""
    return (
        "regression" if classify_data_type(data_type) == "numeric" else "classification"
    )


def numeric_columns(df: DataFrame, exclude: Iterable[str | None] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if classify_data_type(field.dataType) == "numeric"
        and field.name not in excluded
    ]


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(
            f"Missing {description}: {', '.join(missing)}. The table has: {', '.join(df.columns)}"
        )


def find_time_column(df: DataFrame) -> str:
    """Return the first column named in ``TIME_COLUMN_NAMES``, falling back to the first date or timestamp column."""
    name_matches = [name for name in df.columns if name.lower() in TIME_COLUMN_NAMES]
    type_matches = [
        field.name
        for field in df.schema
        if classify_data_type(field.dataType) == "time"
    ]
    if not name_matches and not type_matches:
        raise ValueError(f"No usable time column among: {', '.join(df.columns)}")
    return (name_matches or type_matches)[0]

"""Select and format rows for display in previews, pages, snippets and report tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
)

from sensorloom.functions.columns import column, columns, classify_data_type
from sensorloom.functions.numeric import finite, finite_or_zero
from sensorloom.functions.text import shortened
from sensorloom.functions.times import as_timestamp, format_iso, minute_text
from sensorloom.operators.ordering import INDEX, first_n_per_group, with_index

PAGE_ROWS = 50
PREVIEW_ROWS = 5_000
PREDICTION_PREVIEW_ROWS = 20_000
REPORT_ROWS = 50
REPORT_COLUMNS = 8
SNIPPET_ROWS = 5


def move_columns_to_front(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Reorder the columns so that ``col_names`` come first."""
    return df.select(
        *columns([*col_names, *(name for name in df.columns if name not in col_names)])
    )


def to_json_safe_number(col_name: str) -> Column:
    """Make a numeric column JSON-safe: null and NaN become 0, and infinities become null."""
    value = column(col_name)
    return F.when(value.isNull() | F.isnan(value), 0.0).otherwise(finite(value))


def _format_preview_cell(df: DataFrame, field: StructField) -> Column:
    value = column(field.name)
    if classify_data_type(field.dataType) == "time":
        return F.coalesce(
            format_iso(as_timestamp(df, field.name), milliseconds=True), F.lit("0")
        )
    if isinstance(field.dataType, DoubleType | FloatType):
        return to_json_safe_number(field.name)
    if isinstance(field.dataType, NumericType | StringType):
        return F.coalesce(value, F.lit(0).cast(field.dataType))
    return value


def preview(
    df: DataFrame, order_by: Sequence[str | Column], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows in JSON-safe form, with ``line_number`` and the input's ``total_rows``.

    Missing values become 0, infinities become null and timestamps become ISO strings. Each task keeps only its
    local top ``n`` rows, and only the global top ``n`` are numbered in a single partition.
    """
    top_df = (
        df.orderBy(*columns(order_by))
        .limit(n)
        .coalesce(1)
        .sortWithinPartitions(*columns(order_by))
    )
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_number"),
        *[_format_preview_cell(df, field).alias(field.name) for field in df.schema],
        F.lit(df.count()).cast("bigint").alias("total_rows"),
    )


def paginate(
    df: DataFrame, order_by: Sequence[str | Column], page_size: int = PAGE_ROWS
) -> DataFrame:
    """Add 1-based ``page_number`` and ``page_row`` columns."""
    index = F.col(INDEX)
    page_cols = {
        "page_number": F.call_function("div", index, F.lit(page_size)) + 1,
        "page_row": (index % page_size + 1).cast("int"),
    }
    return with_index(df, order_by).withColumns(page_cols).drop(INDEX)


def get_page(
    df: DataFrame,
    order_by: Sequence[str | Column],
    page_number: int,
    page_size: int = PAGE_ROWS,
) -> DataFrame:
    """Return one page. Early pages use a top-k without a shuffle; later pages require indexing the whole table."""
    if page_number < 1:
        raise ValueError("Pages count from 1")
    if page_number * page_size <= PREDICTION_PREVIEW_ROWS:
        return (
            df.orderBy(*columns(order_by))
            .offset((page_number - 1) * page_size)
            .limit(page_size)
        )
    page_df = paginate(df, order_by, page_size).filter(
        F.col("page_number") == page_number
    )
    return page_df.orderBy("page_row").drop("page_number", "page_row")


def last_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int = SNIPPET_ROWS
) -> DataFrame:
    """Return the last ``n`` rows of each group, with ``line_number`` starting at 1 for the last row."""
    return first_n_per_group(
        df, by, [key.desc() for key in columns(order_by)], n, "line_number"
    )


def head_and_tail(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    n: int = SNIPPET_ROWS,
    max_rows: int = 20,
) -> DataFrame:
    """Return the first and last ``n`` rows of each group, or the whole group if it has at most ``max_rows`` rows.

    Adds ``section`` ('head', 'tail' or 'all'), the row's ``line_number`` in its group and the group's ``n_readings``.
    """
    if max_rows < 2 * n:
        raise ValueError("Head and tail would overlap")
    head_df = first_n_per_group(
        df, by, [key.asc() for key in columns(order_by)], max_rows, "_place"
    )
    tail_df = last_n_per_group(df, by, order_by, n).withColumnRenamed(
        "line_number", "_place"
    )
    group_key = F.struct(F.lit(0), *columns(by)).alias("_group")
    group_sizes_df = df.groupBy(group_key).agg(F.count("*").alias("n_readings"))
    combined_df = head_df.withColumn("_from_end", F.lit(False)).unionByName(
        tail_df.withColumn("_from_end", F.lit(True))
    )

    rank = F.col("_place")
    size = F.col("n_readings")
    is_tail = F.col("_from_end")
    section = (
        F.when(size <= max_rows, F.when(~is_tail, "all"))
        .when(is_tail, "tail")
        .when(rank <= n, "head")
    )
    label_cols = {
        "section": section,
        "line_number": F.when(is_tail, size - rank + 1).otherwise(rank),
    }
    labelled_df = (
        combined_df.withColumn("_group", group_key)
        .join(group_sizes_df, "_group")
        .withColumns(label_cols)
    )
    return labelled_df.filter(F.col("section").isNotNull()).drop(
        "_group", "_place", "_from_end"
    )


def format_report_cells(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Format columns for print: show timestamps to the minute, truncate long strings and fill missing measures with 0."""
    if len(col_names) > REPORT_COLUMNS:
        raise ValueError(f"A printed report holds at most {REPORT_COLUMNS} columns")

    def format_cell(name: str) -> Column:
        data_type = df.schema[name].dataType
        if classify_data_type(data_type) == "time":
            return minute_text(as_timestamp(df, name))
        if isinstance(data_type, FractionalType):
            return finite_or_zero(name)
        return shortened(name) if isinstance(data_type, StringType) else column(name)

    return df.withColumns({name: format_cell(name) for name in col_names})

"""Text column and row key helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.storage import snapshot


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_text_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid name collisions with columns an operator adds."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def document_key() -> Column:
    """Build a join key that tolerates null or duplicate ids and sorts documents by id, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("hash"),
    )


def with_row_ids(df: DataFrame, snapshot_name: str) -> DataFrame:
    """Add a unique ``row`` id and materialize the result, so that ids are stable across task retries."""
    return snapshot(
        df.withColumn("row", F.monotonically_increasing_id()), snapshot_name
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name

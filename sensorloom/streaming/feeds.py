"""Streaming file sources for live ingestion and for backfills from stored tables."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.columns import column
from sensorloom.functions.hashing import row_hash
from sensorloom.storage import Files

BATCH_BYTES = 16 << 30

_SPLIT_FILE_BYTES = 8 << 20


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream files as they arrive in a folder. The explicit schema keeps unexpected files from causing schema drift.

    Micro-batches are limited by ``files_per_batch`` if set, or else by ``batch_bytes``, which bounds the work
    repeated after a restart.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**rate_limit)
        .load(folder)
    )


def backfill_feed(
    spark: SparkSession,
    table_path: str,
    schema: str,
    arrival_col: str,
    staging_folder: str,
    min_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a Parquet table as a stream of at least ``min_batches`` micro-batches of at most ``batch_bytes`` each.

    A table with enough files is streamed in place. Spark never splits a file across micro-batches, so a table with
    too few is first range-partitioned by ``arrival_col`` into ``staging_folder``. A restart reuses the staged files,
    or rewrites them if staging was interrupted.
    """
    files = Files(spark)
    source_df = spark.read.schema(schema).parquet(table_path)
    if files.exists(staging_folder) or len(source_df.inputFiles()) < min_batches:
        num_partitions = min_batches * (
            1 + files.size(table_path) // (min_batches * _SPLIT_FILE_BYTES)
        )
        repartitioned_df = source_df.repartitionByRange(
            num_partitions, column(arrival_col), row_hash(source_df)
        )
        table_path, _ = files.write_once(staging_folder, repartitioned_df.write.parquet)
    return read_feed(
        spark,
        table_path,
        schema,
        batch_bytes=max(1, min(batch_bytes, files.size(table_path) // min_batches)),
    )

"""Pipeline from raw documents to packed training sequences: quality filtering, line dedup, near-dedup and packing.

Every stage takes a Spark session, the previous stage's output, and the directory of the source tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.llm.batches import use_small_batches
from sensorloom.llm.line_dedup import dedup_lines
from sensorloom.llm.quality import filter_by_quality
from sensorloom.llm.queries import packing_manifest, read_corpus
from sensorloom.llm.simhash import drop_near_duplicates
from sensorloom.storage import snapshot


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers for their language and source."""
    use_small_batches(spark)
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents whose lines were all removed.

    ``n_chars`` is recomputed. Documents that had no lines, and all other columns, are left unchanged.
    """
    use_small_batches(spark)
    deduped_df = dedup_lines(
        docs.select(
            "doc_id",
            "text",
            F.struct(*columns(docs.drop("text").columns)).alias("before"),
        )
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return filtered_df.select(
        [
            updated_columns.get(name, F.col("before")[name]).alias(name)
            for name in docs.columns
        ]
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates (3-word shingles, Hamming distance <= 3), keeping the smallest id per cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into sequences of 2,048 tokens."""
    use_small_batches(spark)
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet on shared storage."""
    df = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = snapshot(stage(spark, df, sf_dir), name)
    return df

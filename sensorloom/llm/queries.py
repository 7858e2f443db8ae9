"""Queries that apply each corpus operator to a full table. Each takes a SparkSession and a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm import bpe, warc
from sensorloom.llm.batches import use_small_batches
from sensorloom.llm.embedding_dedup import group_similar_embeddings
from sensorloom.llm.language_model import train_language_model
from sensorloom.llm.line_dedup import dedup_lines
from sensorloom.llm.packing import SEQUENCE_TOKENS, tokenize_and_split, pack_pieces
from sensorloom.llm.quality import evaluate_quality
from sensorloom.llm.simhash import group_by_simhash
from sensorloom.llm.token_counts import count_tokens
from sensorloom.llm.tokenizing import tokenizer_path
from sensorloom.sources.folders import FolderStore
from sensorloom.storage import new_folder_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table of texts, pages or embeddings, configuring the session to use small batches for these large rows."""
    use_small_batches(spark)
    return FolderStore(spark, folder).read(table)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links (same label, cosine similarity of at least 0.93) and its near-duplicate group."""
    return group_similar_embeddings(read_corpus(spark, folder, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash over 3-word shingles and its group at a Hamming distance threshold of 3."""
    groups = group_by_simhash(read_corpus(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    return bpe.decode(
        bpe.encode(read_corpus(spark, folder, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line, and report the number removed per document."""
    return dedup_lines(read_corpus(spark, folder, "documents").select("doc_id", "text"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    counts = count_tokens(
        read_corpus(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on an 80% split of the corpus."""
    docs = read_corpus(spark, folder, "documents")
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 5 <=> 1")
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and per-source outlier check."""
    return evaluate_quality(read_corpus(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, using revisit records for duplicate payloads, then read back and summarize the records."""
    chunks = warc.chunk_records(read_corpus(spark, folder, "pages"))
    archives = warc.write_archives(chunks, new_folder_path(spark, "warc"))
    return warc.summarize_records(warc.read_archives(archives))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return packing_manifest(read_corpus(spark, folder, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each piece with its sequence, its offset and a checksum in place of its token ids."""
    pieces = tokenize_and_split(docs, tokenizer_path(WORD_TOKENIZER), END_ID)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )

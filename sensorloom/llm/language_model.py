"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended to each text. A token's
probability is that of its leaf class given the history (see ``maxent``), times its share of the leaf's smoothed
count. The most frequent tokens each have a dedicated leaf. All others are assigned to shared leaves by spelling, and
each shared leaf reserves a pseudocount of 0.5 for out-of-vocabulary words, so the probabilities sum to 1.

The vocabulary table grows with the corpus. A bounded list of frequent tokens is broadcast and the rest are joined,
which also keeps hot keys out of that join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    slice_batches,
    flatten_text_bytes,
)
from sensorloom.llm.documents import with_row_ids, select_text_columns
from sensorloom.llm.maxent import (
    CHILDREN,
    N_LEAVES,
    Examples,
    Softmax,
    train_in_parallel,
)
from sensorloom.operators.partitioning import balanced_join, spread
from sensorloom.storage import snapshot

END = ""
SMOOTHING = 0.5
HASH_BITS = 16
SYNC_ROUNDS = 3
TOKENS_PER_LEARNER = 6_000_000
BROADCAST_TOKENS = 1 << 19

_MAX_BROADCAST_TOKEN_LENGTH = 64
_N_DEDICATED_LEAVES = N_LEAVES // 2
_SLICE_BYTES = 4 << 20
_IS_PUNCTUATION = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its vocabulary.

    ``counts`` has a (``token``, ``count``) row for each of the ``n_distinct`` distinct training tokens, and
    ``n_tokens`` is the total number of training tokens.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: Broadcast
    leaf_masses: np.ndarray
    softmax: Softmax

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` per row.

        Both scores are log10 probabilities of the whole text: ``base_score`` under a unigram model with add-0.5
        smoothing, and ``score`` under this model. A null or empty text consists of the end token only. Every input
        row yields one output row, including duplicate rows and null or duplicate ids. Other columns are ignored.
        """
        softmax_bc = docs.sparkSession.sparkContext.broadcast(vars(self.softmax))
        schema = "doc_id bigint, n_tokens bigint, log_leaves double, log_counts double, rare array<string>"
        scored = spread(select_text_columns(docs)).mapInArrow(
            partial(_score_texts, self.frequent, self.leaf_masses, softmax_bc), schema
        )
        scored = with_row_ids(scored, "text-scores")
        rare_tokens = scored.select("row", F.explode("rare").alias("token"))
        rare_tokens = (
            balanced_join(rare_tokens, self.counts, ["token"])
            .groupBy("row")
            .agg(
                F.count_if(F.col("count").isNull()).alias("n_unknown"),
                F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
                    "log_rare_counts"
                ),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("log_rare_counts", F.lit(0.0))
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return scored.join(rare_tokens, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_tokens - coalesce(n_unknown, 0) AS n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_leaves")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    hash_bits: int = HASH_BITS,
    syncs: int = SYNC_ROUNDS,
    tokens_per_learner: int = TOKENS_PER_LEARNER,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> LanguageModel:
    """Build the vocabulary of ``docs`` and train for one epoch. Empty input yields an untrained model.

    Texts are hash-partitioned across learners, so the result does not depend on the file layout or the cluster. The
    learners' weights are merged ``syncs`` times. Each feature has 2 ** ``hash_bits`` weight rows. ``broadcast_tokens``
    caps the number of frequent tokens to broadcast; above 2,048 it only affects the query plan.
    """
    texts = select_text_columns(docs)
    partial_counts = spread(texts).mapInArrow(_count, "token string, count bigint")
    counts = snapshot(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )
    frequency_bin = F.floor(4 * F.log2("count"))
    histogram = sorted(
        counts.groupBy(frequency_bin).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    cumulative_sizes = zip(histogram, accumulate(size for _, size, _ in histogram))
    broadcast_bins = [
        bin_id for (bin_id, *_), size in cumulative_sizes if size <= broadcast_tokens
    ]
    should_broadcast = frequency_bin.isin(broadcast_bins) & (
        F.octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    frequent = docs.sparkSession.sparkContext.broadcast(
        _assign_leaves(counts.filter(should_broadcast).toArrow())
    )
    n_distinct = sum(size for _, size, _ in histogram)
    n_tokens = sum(total for *_, total in histogram)

    leaf_masses = np.where(np.arange(N_LEAVES) < _N_DEDICATED_LEAVES, 0.0, SMOOTHING)
    token_masses = counts.mapInArrow(
        partial(_compute_leaf_masses, frequent), "leaf bigint, mass double"
    )
    for leaf, mass in token_masses.groupBy("leaf").sum("mass").collect():
        leaf_masses[leaf] += mass

    softmax = Softmax.untrained(leaf_masses, hash_bits)
    n_learners = max(math.ceil(n_tokens / syncs / tokens_per_learner), 1)
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    for sync_round in range(syncs):
        learner_id = (F.shiftright(doc_hash, 24) % n_learners).cast("int")
        train_df = (
            texts.filter(doc_hash % syncs == sync_round)
            .repartitionById(n_learners, learner_id)
            .sortWithinPartitions(doc_hash)
        )
        softmax = train_in_parallel(
            softmax, train_df, n_learners, partial(_build_examples, frequent)
        )
    return LanguageModel(counts, n_tokens, n_distinct, frequent, leaf_masses, softmax)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the flattened token sequence as indices into them, and the offsets of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).dictionary_encode()
    n_words = np.bincount(
        split.value_parent_indices().filter(is_word).to_numpy(), minlength=len(texts)
    )
    token_ids = np.insert(
        words.indices.to_numpy(), n_words.cumsum(), len(words.dictionary)
    )
    return (
        pa.concat_arrays([words.dictionary, pa.array([END], texts.type)]),
        token_ids,
        lengths_to_offsets(n_words + 1),
    )


def _spelling_leaves(tokens: pa.Array) -> np.ndarray:
    """Map tokens to shared leaves: the first two bytes (a language hint) select the class, the last byte the leaf."""
    data, offsets = flatten_text_bytes(tokens)
    data = np.append(data, [0, 0]).astype(np.int64)
    lengths = np.diff(offsets)
    first_byte = data[offsets[:-1]] * (lengths > 0)
    second_byte = data[offsets[:-1] + 1] * (lengths > 1)
    last_byte = data[offsets[1:] - 1] * (lengths > 0)
    suffix_bin = np.where(
        _IS_PUNCTUATION[last_byte], last_byte % 4, 4 + last_byte % (CHILDREN - 4)
    )
    return _N_DEDICATED_LEAVES + (
        (first_byte * 31 + second_byte) * CHILDREN + suffix_bin
    ) % (N_LEAVES - _N_DEDICATED_LEAVES)


def _assign_leaves(frequent: pa.Table) -> pa.Table:
    """Add a ``leaf`` column, giving the most frequent tokens dedicated leaves.

    Dedicated leaves are assigned alphabetically so that each class groups similar spellings.
    """
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = frequent["token"].combine_chunks()
    leaves = _spelling_leaves(tokens)
    dedicated_idx = pc.sort_indices(tokens[:_N_DEDICATED_LEAVES]).to_numpy()
    leaves[dedicated_idx] = np.arange(len(dedicated_idx))
    return frequent.append_column("leaf", [leaves])


def _lookup_tokens(
    tokens: pa.Array, frequent: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's leaf and count. The count is 0 for tokens not in ``frequent``."""
    matches = frequent.select(["leaf", "count"]).take(
        pc.index_in(tokens, frequent["token"])
    )
    leaves = pc.coalesce(matches["leaf"], pa.array(_spelling_leaves(tokens)))
    return leaves.to_numpy(), matches["count"].fill_null(0).to_numpy()


def _count(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=2 * _SLICE_BYTES):
        tokens, token_ids, _ = _tokenize(batch["text"])
        yield pa.record_batch({"token": tokens, "count": np.bincount(token_ids)})


def _compute_leaf_masses(
    frequent: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    top_tokens = frequent.value.slice(0, _N_DEDICATED_LEAVES)
    for batch in filter(len, batches):
        leaves, _ = _lookup_tokens(batch["token"], top_tokens)
        yield pa.record_batch(
            {"leaf": leaves, "mass": batch["count"].to_numpy() + SMOOTHING}
        )


def _build_examples(frequent: Broadcast, batches: Batches) -> Iterator[Examples]:
    top_tokens = frequent.value.slice(0, _N_DEDICATED_LEAVES)
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        tokens, token_ids, offsets = _tokenize(batch["text"])
        yield Examples.from_texts(
            _lookup_tokens(tokens, top_tokens)[0][token_ids], offsets
        )


def _score_texts(
    frequent: Broadcast, masses: np.ndarray, softmax: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores per text, excluding the counts of its ``rare`` tokens, which are joined in later."""
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        tokens, token_ids, offsets = _tokenize(batch["text"])
        leaves, counts = _lookup_tokens(tokens, frequent.value)
        log_leaves = Softmax(**softmax.value).log_probabilities(
            Examples.from_texts(leaves[token_ids], offsets)
        )
        log_leaves = log_leaves / math.log(10) - np.log10(masses[leaves])[token_ids]
        log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0.0)[token_ids]
        rare_idx = np.flatnonzero(counts[token_ids] == 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_leaves": np.add.reduceat(log_leaves, offsets[:-1]),
                "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_idx, offsets), tokens.take(token_ids[rare_idx])
                ),
            }
        )

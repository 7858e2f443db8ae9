"""Latent Dirichlet allocation on sparse word counts, using online variational Bayes (Hoffman, Blei and Bach, 2010).

In each iteration, Spark samples documents and sums the tasks' sufficient statistics. Updates and seeded sampling
match Spark ML's ``LDA``, but inference is vectorized over blocks of documents and runs once for repeated samples.
"""

import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.matrices import to_list_array

# Maximum number of elements in a block (one per word and topic), unless a single document needs more.
BLOCK_NUMBERS = 1 << 18

_TOLERANCE = 1e-3
_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.51
# When scoring, Spark ML initializes every document's topic weights from this seed, regardless of the training seed.
_SCORING_SEED = 1421925485
_EPSILON = 1e-100
_NUM_CHUNKS = 64
_NO_ROWS = np.empty(0, np.intp)
_ENTRY_DTYPE = np.dtype([("slot", "<i4"), ("count", "<i4")])
_LOW_NIBBLE_MASK = 0x0F0F0F0F0F0F0F0F
_BERNOULLI = np.array([1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66])
_SHIFTS = np.arange(8.0)


def _digamma_fractions() -> tuple[np.ndarray, np.ndarray]:
    """Return factors and offsets such that digamma(x) = log(x + 8) - sum(factor / (x + offset)), to within 1e-12.

    The first eight terms shift x to where the asymptotic series is accurate. The rest approximate that series.
    """
    nodes = np.linspace(-1, 1, 11)
    series = np.zeros(11)
    series[0], series[1::2] = 0.5, _BERNOULLI / np.arange(2, 12, 2)
    factors = np.linalg.solve(np.vander(-nodes, increasing=True).T, series)
    return (
        np.r_[np.ones(len(_SHIFTS)), factors],
        np.r_[_SHIFTS, len(_SHIFTS) + nodes][:, None],
    )


_FACTORS, _OFFSETS = _digamma_fractions()


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for positive ``x``. Inputs are small, so the number of array operations dominates the cost."""
    fractions = x.ravel() + _OFFSETS
    total = np.dot(_FACTORS, np.reciprocal(fractions, out=fractions)).reshape(x.shape)
    # Match Spark ML's digamma, which is lower by up to 3e-9. That can change the step at which a document converges.
    total += np.maximum(x, x - np.floor(x) + 49.0) ** -4.0 / 60.0
    return np.log(x + len(_SHIFTS)) - total


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_digamma``."""
    shifted = x + len(_SHIFTS)
    series = np.polyval(_BERNOULLI[::-1], shifted**-2) / shifted**3
    return (
        1 / shifted
        + 0.5 / shifted**2
        + series
        + (np.add.outer(_SHIFTS, x) ** -2).sum(axis=0)
    )


def _dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(weights), with one distribution per row."""
    return _digamma(weights) - _digamma(weights.sum(axis=-1, keepdims=True))


def pack_counts(vector: str | Column) -> Column:
    """Pack a sparse vector of integer counts into bytes, which Spark passes to Python without per-value conversion."""

    def to_little_endian_hex(entry: Column) -> Column:
        # Reversing the hex digits also swaps the nibbles of each byte, so swap them first to compensate.
        low = entry.bitwiseAND(_LOW_NIBBLE_MASK)
        high = F.shiftright(entry, 4).bitwiseAND(_LOW_NIBBLE_MASK)
        return F.rpad(
            F.reverse(F.hex(F.shiftleft(low, 4).bitwiseOR(high))),
            2 * _ENTRY_DTYPE.itemsize,
            "0",
        )

    fields = F.unwrap_udt(vector)
    entries = F.zip_with(
        fields["indices"],
        fields["values"],
        lambda idx, n: F.shiftleft(n.cast("bigint"), 32) + idx,
    )
    return F.unhex(F.array_join(F.transform(entries, to_little_endian_hex), ""))


@dataclass(frozen=True)
class TopicInference:
    """Model state for inference in a task: term-topic weights (``affinities``) and the document-topic ``prior``."""

    affinities: np.ndarray
    prior: np.ndarray

    @classmethod
    def of(cls, topics: np.ndarray, prior: np.ndarray) -> "TopicInference":
        return cls(
            np.column_stack([np.exp(_dirichlet_expectation(topic)) for topic in topics])
            + _EPSILON,
            prior,
        )

    def weights(self, docs: Sequence[bytes], init_weights: np.ndarray) -> np.ndarray:
        """Infer one row of topic weights per packed document. Each document converges independently of the others.

        Some documents need 100 times more iterations than others, so unconverged ones carry over to the next block.
        """
        queue = _DocumentQueue(docs, len(init_weights))
        weights = np.tile(init_weights, (len(docs), 1))
        rows = _NO_ROWS
        while len(rows := queue.top_up(rows)):
            _, counts, affinities = self._block(docs, rows)
            refill_threshold = len(rows) // 2
            while len(rows) > refill_threshold:
                weights[rows], is_active = self._step(affinities, counts, weights[rows])
                rows, counts, affinities = _compact_rows(
                    is_active, rows, counts, affinities
                )
        return weights

    def add_evidence(
        self, stats: np.ndarray, sampled_docs: Sequence[bytes], init_weights: np.ndarray
    ) -> None:
        """Accumulate into each topic's row of ``stats``: per-term statistics, log proportions, then document count.

        Consecutive duplicates of a document are inferred once and weighted by their number of occurrences.
        """
        docs, repeats = zip(
            *[(doc, len(list(group))) for doc, group in groupby(sampled_docs)]
        )
        repeats = np.array(repeats, float)
        elog_theta = _dirichlet_expectation(self.weights(docs, init_weights))
        queue = _DocumentQueue(docs, len(init_weights))
        while len(rows := queue.top_up(_NO_ROWS)):
            (term_ids, counts, affinities), exp_elog_theta = self._block(
                docs, rows
            ), np.exp(elog_theta[rows])
            ratios = _count_ratios(
                affinities, counts * repeats[rows, None], exp_elog_theta
            )
            buffer = np.empty(term_ids.shape)
            for topic_stats, topic_weight in zip(stats, exp_elog_theta.T):
                np.add.at(
                    topic_stats,
                    term_ids.ravel(),
                    np.multiply(ratios, topic_weight[:, None], out=buffer).ravel(),
                )
        stats[:, -2] += repeats @ elog_theta
        stats[:, -1] += len(sampled_docs)

    def _block(
        self, docs: Sequence[bytes], rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return zero-padded term ids and counts of shape (doc, word), and affinities of shape (doc, topic, word)."""
        selected = [docs[row] for row in rows.tolist()]
        width = max(map(len, selected))
        entries = np.frombuffer(
            b"".join([doc.ljust(width, b"\0") for doc in selected]), _ENTRY_DTYPE
        ).reshape(len(rows), -1)
        term_ids = entries["slot"].astype(np.intp)
        counts = entries["count"].astype(float)
        return (
            term_ids,
            counts,
            np.ascontiguousarray(
                self.affinities.take(term_ids, axis=0).transpose(0, 2, 1)
            ),
        )

    def _step(
        self, affinities: np.ndarray, counts: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Iterate until at least 1/8 of the documents converge. Return the weights and a mask of unconverged ones."""
        is_active = np.ones(len(weights), bool)
        ones = np.ones(len(self.prior))
        while np.count_nonzero(is_active) > 7 / 8 * len(weights):
            exp_elog_theta = np.exp(_digamma(weights)) + _EPSILON
            ratios = _count_ratios(affinities, counts, exp_elog_theta)
            new_weights = (
                exp_elog_theta * (affinities @ ratios[:, :, None])[:, :, 0] + self.prior
            )
            change = np.abs(new_weights - weights).dot(ones)
            np.copyto(weights, new_weights, where=is_active[:, None])
            is_active &= change > _TOLERANCE * len(self.prior)
        return weights, is_active


def _compact_rows(keep_mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Filter each array's rows by ``keep_mask`` in place, filling gaps with trailing rows to avoid a full copy."""
    n_kept = np.count_nonzero(keep_mask)
    gaps = np.flatnonzero(~keep_mask[:n_kept])
    tail_rows = n_kept + np.flatnonzero(keep_mask[n_kept:])
    for array in arrays:
        array[gaps] = array[tail_rows]
    return [array[:n_kept] for array in arrays]


class _DocumentQueue:
    """Queue of packed document indices, ordered shortest first to minimize padding within a block."""

    def __init__(self, docs: Sequence[bytes], n_topics: int):
        sizes = np.array([len(doc) for doc in docs]) // _ENTRY_DTYPE.itemsize * n_topics
        self._waiting = np.argsort(sizes, kind="stable")
        self._sizes = np.sort(sizes)

    def top_up(self, rows: np.ndarray) -> np.ndarray:
        """Return ``rows`` extended with as many queued documents as fit in the same block."""
        block_sizes = self._sizes * (len(rows) + 1 + np.arange(len(self._sizes)))
        n_new = max(np.count_nonzero(block_sizes <= BLOCK_NUMBERS), 1 - len(rows))
        new_rows, self._waiting, self._sizes = (
            self._waiting[:n_new],
            self._waiting[n_new:],
            self._sizes[n_new:],
        )
        return np.concatenate([rows, new_rows])


def _count_ratios(
    affinities: np.ndarray, counts: np.ndarray, leanings: np.ndarray
) -> np.ndarray:
    """Divide each word count by the word's unnormalized likelihood under its document's topic mix (``leanings``)."""
    normalizer = (leanings[:, None] @ affinities)[:, 0]
    return np.divide(counts, normalizer, out=normalizer)


def fit_topic_distributions(
    docs_df: DataFrame,
    counts: str,
    vocab_size: int,
    n_topics: int,
    max_iter: int,
    batch_share: float,
    seed: int,
) -> Column:
    """Fit LDA on ``docs_df`` and return a column with each document's topic distribution.

    The ``counts`` column must hold ``pack_counts`` output with at least one word. Materialize ``docs_df`` first: it
    is read in every iteration, and sampling depends on its partitioning and row order.
    """
    spark = docs_df.sparkSession
    n_docs = docs_df.count()
    n_partitions = docs_df.rdd.getNumPartitions()
    # A zero-iteration fit validates the parameters and yields the seeded initial topics. It consumes the first seed.
    dummy_df = spark.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), vocab_size)).alias(counts)
    )
    init_model = LDA(
        featuresCol=counts,
        k=n_topics,
        maxIter=0,
        subsamplingRate=batch_share,
        seed=seed,
    ).fit(dummy_df)
    topics = init_model.topicsMatrix().toArray().T
    prior = init_model.estimatedDocConcentration().toArray()
    next_seed = spark._jvm.java.util.Random(seed).nextLong
    next_seed()

    n_updates = 0
    for _ in range(max_iter):
        sample_df = _sample_with_replacement(
            docs_df.select(counts), batch_share, next_seed()
        )
        if sample_df.isEmpty():
            continue
        init_weights = _init_topic_weights(spark, next_seed(), n_partitions, n_topics)
        inference = TopicInference.of(topics, prior)
        stats = _aggregate_sufficient_stats(sample_df, inference, init_weights)
        n_updates += 1
        learning_rate = (_LEARNING_OFFSET + n_updates) ** -_LEARNING_DECAY
        word_counts = (
            stats[:, :-2]
            * inference.affinities.T
            * (n_docs / math.ceil(batch_share * n_docs))
        )
        topics = (1 - learning_rate) * topics + learning_rate * (
            word_counts + 1 / n_topics
        )
        prior = _update_prior(prior, stats[:, -2] / stats[:, -1], learning_rate)

    fitted, (scoring_weights,) = TopicInference.of(topics, prior), _init_topic_weights(
        spark, _SCORING_SEED, 1, n_topics
    )

    def infer_distributions(packed: pa.Array) -> pa.Array:
        weights = fitted.weights(packed.to_pylist(), scoring_weights)
        return to_list_array(weights / weights.sum(axis=1, keepdims=True))

    return F.arrow_udf(infer_distributions, "array<double>")(counts)


def _sample_with_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample with replacement via the RDD API, as ``DataFrame.sample`` differs from Spark ML for small fractions."""
    spark = df.sparkSession
    sample_rdd = df._jdf.javaRDD().sample(True, float(fraction), seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )


def _init_topic_weights(
    spark: SparkSession, seed: int, n_partitions: int, n_topics: int
) -> np.ndarray:
    """Draw initial topic weights near 1, with one vector per partition that all its documents share."""
    jvm = spark._jvm
    init_weights = np.empty((n_partitions, n_topics))
    gamma = jvm.breeze.stats.distributions.Gamma
    basis = jvm.breeze.stats.distributions.RandBasis
    twister = jvm.org.apache.commons.math3.random.MersenneTwister
    # A small seed would reach Java as an int, which seeds differently from a long, so pass its two 32-bit halves.
    seed_parts = spark.sparkContext._gateway.new_array(jvm.int, 2)
    for partition_id, weights in enumerate(init_weights):
        seed_parts[0], seed_parts[1] = struct.unpack(
            ">ii", struct.pack(">Q", (seed + partition_id) % 2**64)
        )
        distribution = gamma(100.0, 0.01, basis(twister(seed_parts)))
        weights[:] = [distribution.draw() for _ in weights]
    return init_weights


def _aggregate_sufficient_stats(
    sample_df: DataFrame, inference: TopicInference, init_weights: np.ndarray
) -> np.ndarray:
    """Run one E-step. Spark sums the tasks' statistics by chunk in a fixed order, and only the total is collected."""
    sc = sample_df.sparkSession.sparkContext
    inference_bc, (vocab_size, n_topics) = (
        sc.broadcast(inference),
        inference.affinities.shape,
    )

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((n_topics, vocab_size + 2))
        partition_id = None
        for batch in filter(len, batches):
            partition_id = batch.column(1)[0].as_py()
            inference_bc.value.add_evidence(
                stats, batch.column(0).to_pylist(), init_weights[partition_id]
            )
        if partition_id is not None:
            chunks = [
                chunk.tobytes() for chunk in np.array_split(stats.ravel(), _NUM_CHUNKS)
            ]
            yield pa.record_batch(
                {
                    "piece": range(_NUM_CHUNKS),
                    "numbers": chunks,
                    "origin": [partition_id] * _NUM_CHUNKS,
                }
            )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["piece"].to_pylist(), batch["numbers"])
        )
        for chunk_id, group in groupby(chunks, lambda chunk: chunk[0]):
            total = sum(np.frombuffer(values.as_py()) for _, values in group)
            yield pa.record_batch({"piece": [chunk_id], "numbers": [total.tobytes()]})

    schema = "piece long, numbers binary"
    stats_df = sample_df.select("*", F.spark_partition_id()).mapInArrow(
        compute_partition_stats, f"{schema}, origin long"
    )
    shuffled_df = stats_df.repartition(
        min(len(init_weights), sc.defaultParallelism, _NUM_CHUNKS), "piece"
    )
    try:
        totals = (
            shuffled_df.sortWithinPartitions("piece", "origin")
            .mapInArrow(sum_chunks, schema)
            .toArrow()
        )
    finally:
        inference_bc.destroy()
    return np.frombuffer(
        b"".join(totals.sort_by("piece")["numbers"].to_pylist())
    ).reshape(n_topics, -1)


def _update_prior(
    prior: np.ndarray, mean_elog_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step fitting the prior to the log topic proportions, if the result stays positive."""
    gradient = mean_elog_theta - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    new_prior = prior + learning_rate * (gradient - correction) / curvature
    return new_prior if (new_prior > 0).all() else prior

"""Hierarchical softmax over hashed n-gram and skip-gram features, trained with distributed SGD.

The outcomes are the leaves of a class tree. Each level applies a softmax over one class's children, whose logits are
their log priors plus one weight row for each context feature. Rows are selected by hashing the feature with the
class, so the model size is fixed and each token accesses only a few rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import Batches

CHILDREN, LEVELS = 16, 3
N_LEAVES = CHILDREN**LEVELS
# Lags of the context tokens in each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_LEVEL_OFFSETS = np.array(
    [(CHILDREN**level - 1) // (CHILDREN - 1) for level in range(LEVELS)]
)[:, None]
_LEAVES_PER_CHILD = CHILDREN ** np.arange(LEVELS - 1, -1, -1)[:, None]
_GOLDEN_RATIO = np.uint64(0x9E37_79B9_7F4A_7C15)
_BATCH_TOKENS = 2048
# A row's learning rate is _RATE / (_PRIOR_VISITS + its update count), which keeps rarely updated rows near zero.
_RATE, _PRIOR_VISITS = 6.0, 80.0
_MAX_LOGIT = 60.0
_SHARDS = 64
_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class Examples:
    """Tokens to predict: the target ``leaves`` and their encoded ``contexts`` for each feature."""

    leaves: np.ndarray
    contexts: np.ndarray

    @classmethod
    def from_texts(cls, leaves: np.ndarray, offsets: np.ndarray) -> "Examples":
        """Build examples from the concatenated leaves of several texts. Contexts never cross a text boundary."""
        positions = np.arange(len(leaves)) - np.repeat(offsets[:-1], np.diff(offsets))
        contexts = np.zeros((len(FEATURES), len(leaves)), np.int64)
        for feature_idx, lags in enumerate(FEATURES):
            for lag in lags:
                lagged_leaves = np.where(
                    positions >= lag, np.roll(leaves, lag), N_LEAVES
                )
                contexts[feature_idx] = (
                    contexts[feature_idx] * (N_LEAVES + 1) + lagged_leaves
                )
        return cls(leaves, contexts)

    def batches(self) -> Iterator["Examples"]:
        for start in range(0, len(self.leaves), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            yield Examples(self.leaves[batch_slice], self.contexts[:, batch_slice])

    def shuffled(self) -> "Examples":
        order = np.random.default_rng(0).permutation(len(self.leaves))
        return Examples(self.leaves.take(order), self.contexts.take(order, axis=1))


@dataclass
class Softmax:
    """Hierarchical softmax. ``priors`` has one row per class; ``weights`` and ``visits`` one per hashed feature."""

    priors: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    def __post_init__(self):
        # An unpickled array has its own copy of its dtype, which makes np.add.at many times slower.
        self.visits = self.visits.view(np.float64)

    @classmethod
    def untrained(cls, leaf_masses: np.ndarray, hash_bits: int) -> "Softmax":
        """Return a model whose leaf probabilities are proportional to ``leaf_masses``, regardless of context."""
        masses = np.vstack(
            [
                leaf_masses.reshape(CHILDREN**level, CHILDREN, -1).sum(axis=2)
                for level in range(LEVELS)
            ]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            priors = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(
                np.float32
            )
        n_rows = len(FEATURES) << hash_bits
        return cls(
            priors,
            np.zeros((n_rows, CHILDREN), np.float32),
            np.full(n_rows, _PRIOR_VISITS),
        )

    def log_probabilities(self, examples: Examples) -> np.ndarray:
        """Return the natural log probability of each leaf given its context."""
        log_probs = []
        for batch in examples.batches():
            _, target_idx, logits = self._logits(batch)
            level_log_probs = logits.ravel()[target_idx] - np.log(
                np.einsum("ij->i", np.exp(logits))
            )
            log_probs.append(
                level_log_probs.reshape(LEVELS, -1).sum(axis=0, dtype=np.float64)
            )
        return np.concatenate(log_probs)

    def learn(self, examples: Examples) -> None:
        """Run one pass of gradient ascent on the log-likelihood, in shuffled mini-batches."""
        for batch in examples.shuffled().batches():
            rows, target_idx, logits = self._logits(batch)
            gradient = np.exp(logits)
            gradient /= -np.einsum("ij->i", gradient)[:, None]
            gradient.ravel()[target_idx] += 1
            for feature_rows in rows:
                np.add.at(self.visits, feature_rows, 1.0)
                learning_rates = (_RATE / self.visits[feature_rows]).astype(np.float32)
                _scatter_add(
                    self.weights,
                    feature_rows,
                    np.einsum("ij,i->ij", gradient, learning_rates),
                )

    def _logits(self, batch: Examples) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's weight row, the target child's flat index and the logits, for every level and token."""
        path = batch.leaves // _LEAVES_PER_CHILD
        classes = _LEVEL_OFFSETS + path // CHILDREN
        rows_per_feature = len(self.weights) // len(FEATURES)
        hashes = (batch.contexts[:, None] * len(self.priors) + classes).view(
            np.uint64
        ) * _GOLDEN_RATIO
        rows = (
            (hashes >> np.uint64(65 - rows_per_feature.bit_length()))
            .view(np.int64)
            .reshape(len(FEATURES), -1)
        )
        rows += np.arange(len(FEATURES))[:, None] * rows_per_feature
        logits = self.priors.take(classes.ravel(), axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        target_idx = np.arange(len(logits)) * CHILDREN + path.ravel() % CHILDREN
        return rows, target_idx, np.minimum(logits, _MAX_LOGIT, out=logits)


def _scatter_add(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Compute ``np.add.at(table, rows, updates)``, using that slow path only for duplicate row indices."""
    positions = np.arange(len(rows), dtype=np.int32)
    last_position = np.empty(len(table), np.int32)
    last_position.put(rows, positions)
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(
        rows, (table.take(rows, axis=0) + updates).view(row_dtype)
    )
    # Viewing the weights as complex numbers adds two of them per operation.
    duplicate_idx = np.flatnonzero(last_position.take(rows) != positions)
    n_pairs = table.shape[1] // 2
    flat_idx = np.add.outer(np.arange(n_pairs), rows.take(duplicate_idx) * n_pairs)
    update_pairs = updates.take(duplicate_idx, axis=0).view(np.complex64).T
    np.add.at(table.view(np.complex64).ravel(), flat_idx.ravel(), update_pairs.ravel())


def train_in_parallel(
    model: Softmax,
    train_df: DataFrame,
    n_learners: int,
    build_examples: Callable[[Batches], Iterator[Examples]],
) -> Softmax:
    """Train a copy of the model on each of the ``n_learners`` partitions of ``train_df`` and merge the results.

    Each row's delta is the mean of the learners' deltas, weighted by their update counts for that row. Spark sums the
    deltas with a tree aggregation, so only one model's worth of data is ever broadcast or collected.
    """
    model_bc = train_df.sparkSession.sparkContext.broadcast(vars(model))

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        base_model = Softmax(**model_bc.value)
        learner_id = TaskContext.get().partitionId()
        local_model = Softmax(
            base_model.priors, base_model.weights.copy(), base_model.visits.copy()
        )
        for examples in build_examples(batches):
            local_model.learn(examples)
        for shard, rows in enumerate(
            np.array_split(np.arange(len(local_model.visits)), _SHARDS)
        ):
            weighted_delta = (
                local_model.weights[rows] - base_model.weights[rows]
            ) * local_model.visits[rows, None]
            sums = np.column_stack(
                [weighted_delta, local_model.visits[rows] - base_model.visits[rows]]
            ).astype(np.float32)
            yield pa.record_batch(
                {"shard": [shard], "team": [learner_id], "sums": [sums.tobytes()]}
            )

    schema = "shard bigint, team bigint, sums binary"
    deltas = train_df.mapInArrow(train_partition, schema)
    while n_learners > 1:
        merge_groups = deltas.withColumn(
            "team", F.expr(f"team DIV {_MERGE_FAN_IN}")
        ).groupBy("shard", "team")
        deltas, n_learners = merge_groups.applyInArrow(_merge_partial_sums, schema), -(
            -n_learners // _MERGE_FAN_IN
        )
    merged = b"".join(row.sums for row in sorted(deltas.collect()))
    sums = np.frombuffer(merged, np.float32).reshape(-1, CHILDREN + 1)
    if not len(sums):
        return model
    visits = model.visits + sums[:, -1]
    return Softmax(
        model.priors,
        (model.weights + sums[:, :-1] / visits[:, None]).astype(np.float32),
        visits,
    )


def _merge_partial_sums(team: pa.Table) -> pa.Table:
    # Sort first so that floating-point rounding does not depend on the order in which the partial sums arrive.
    total = sum(
        np.frombuffer(part, np.float32) for part in sorted(team["sums"].to_pylist())
    )
    return (
        team.slice(0, 1).drop_columns("sums").append_column("sums", [[total.tobytes()]])
    )

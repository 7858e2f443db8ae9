"""Dimensionality reduction models. The prediction is a low-dimensional vector per row."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column
from sensorloom.functions.text import words
from sensorloom.functions.vectors import argmax, weighted_sum
from sensorloom.models.base import PREDICTION, Model
from sensorloom.models.online_lda import pack_counts, fit_topic_distributions
from sensorloom.operators.matrices import moments
from sensorloom.operators.partitioning import spread
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES
from sensorloom.preparation.prepared import Examples, num_training_partitions
from sensorloom.storage import materialize

_COUNTS = "_counts"
# Training on one document costs about as much as training on this many rows of sensor values.
_ROWS_PER_TEXT = 25


@persistent
@dataclass(frozen=True)
class PrincipalComponents(Model):
    """A PCA model. Each component's largest loading is positive; ``explained`` is its explained variance ratio."""

    mean: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        projections = [
            weighted_sum(FEATURES, axis, -axis @ self.mean) for axis in self.components
        ]
        return df.withColumn(PREDICTION, F.array(*projections))


def pca(examples: Examples, n_components: int = 2) -> PrincipalComponents:
    """Fit PCA in a single pass using the covariance matrix, whose size depends only on the number of features."""
    stats = moments(examples.rows, FEATURES)
    variances, axes = np.linalg.eigh(stats.covariance)
    variances = np.maximum(variances[::-1], 0.0)
    axes = axes.T[::-1][:n_components]
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return PrincipalComponents(
        stats.mean,
        axes * signs[:, None],
        variances[:n_components] / (variances.sum() or 1.0),
    )


@persistent
@dataclass(frozen=True)
class Topics(Model):
    """Predicts each row's topic distribution and ``top_topic``. Rows without counts get a uniform distribution."""

    fitted: LocalLDAModel

    def predict(self, df: DataFrame) -> DataFrame:
        counts_df = (
            df
            if _COUNTS in df.columns
            else df.withColumn(_COUNTS, array_to_vector(FEATURES))
        )
        inferred = vector_to_array("_topics")
        k = self.fitted.getK()
        distribution = F.when(F.array_max(inferred) > 0, inferred).otherwise(
            F.array_repeat(F.lit(1 / k), k)
        )
        scored_df = (
            self.fitted.transform(counts_df)
            .withColumn(PREDICTION, distribution)
            .drop(_COUNTS, "_topics")
        )
        return scored_df.withColumn("top_topic", argmax(PREDICTION))


def _fit_topics(
    counts_df: DataFrame,
    n_components: int,
    max_iter: int,
    batch_share: float,
    seed: int,
) -> Topics:
    params = {
        "k": n_components,
        "maxIter": max_iter,
        "subsamplingRate": batch_share,
        "learningOffset": 1.0,
    }
    return Topics(
        LDA(
            featuresCol=_COUNTS, topicDistributionCol="_topics", seed=seed, **params
        ).fit(counts_df)
    )


def lda(
    examples: Examples,
    n_components: int = 10,
    max_iter: int = 10,
    batch_share: float = 1.0,
    seed: int = 42,
) -> Topics:
    """Fit latent Dirichlet allocation on count features, which must be prepared without scaling."""
    with examples.cached(FEATURES) as features_df:
        if not features_df.filter(F.array_min(FEATURES) < 0).isEmpty():
            raise ValueError(
                "Topic models need counts; prepare the features with scale_on: null"
            )
        counts_df = features_df.select(array_to_vector(FEATURES).alias(_COUNTS))
        return _fit_topics(counts_df, n_components, max_iter, batch_share, seed)


def extract_text_topics(
    docs_df: DataFrame,
    key_col: str,
    text_col: str,
    n_topics: int = 10,
    vocab_size: int = 1 << 16,
    max_iter: int = 10,
    batch_share: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Return ``n_words``, ``top_topic`` and ``topic_weights`` for every document with at least one word.

    No words are dropped. They are hashed into ``vocab_size`` buckets, which bounds the model size for any corpus.
    Only the packed word counts are repartitioned by key, which makes the fit independent of the input's layout.
    """
    key = column(key_col)
    n_partitions = num_training_partitions(docs_df.count() * _ROWS_PER_TEXT)
    has_words = column(text_col).rlike(r"\p{L}")
    if docs_df.filter(has_words).isEmpty():
        raise ValueError("There are no words to fit")
    tokenized_df = (
        spread(docs_df).filter(has_words).select(key, words(text_col).alias("_words"))
    )
    hashing_tf = HashingTF(inputCol="_words", outputCol=_COUNTS, numFeatures=vocab_size)
    n_words = F.size("_words").cast("bigint").alias("n_words")
    packed_df = hashing_tf.transform(tokenized_df).select(
        key, n_words, pack_counts(_COUNTS).alias(_COUNTS)
    )
    counts_df = materialize(
        packed_df.repartition(n_partitions, key).sortWithinPartitions(key)
    )
    distribution = fit_topic_distributions(
        counts_df, _COUNTS, vocab_size, n_topics, max_iter, batch_share, seed
    )
    topics_df = counts_df.withColumn("topic_weights", distribution)
    return topics_df.select(
        key, "n_words", argmax("topic_weights").alias("top_topic"), "topic_weights"
    )

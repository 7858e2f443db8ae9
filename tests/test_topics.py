"""Tests that block-wise topic inference matches Spark ML's per-document inference."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from sensorloom.functions.text import words
from sensorloom.models import online_lda
from sensorloom.models.online_lda import TopicInference, pack_counts
from sensorloom.models.reduction import extract_text_topics
from tests.support import assert_close, to_sorted_pandas, get_executed_plan, table

N_SLOTS, GUESS = 512, np.array([0.9, 1.0, 1.1])


@pytest.fixture
def inference():
    return TopicInference.of(
        np.random.default_rng(0).gamma(1.0, size=(3, N_SLOTS)) + 0.1, np.full(3, 1 / 3)
    )


def make_packed_texts(lengths) -> list[bytes]:
    rng = np.random.default_rng(1)
    term_counts = [
        np.column_stack([rng.permutation(N_SLOTS)[:n], rng.integers(1, 9, n)])
        for n in lengths
    ]
    return [counts.astype("<i4").tobytes() for counts in term_counts]


def compute_evidence(inference, *batches) -> np.ndarray:
    evidence = np.zeros((3, N_SLOTS + 2))
    for batch in batches:
        inference.add_evidence(evidence, batch, GUESS)
    return evidence


@pytest.mark.parametrize(
    ("n_texts", "n_partitions", "batch_share"),
    [(400, 2, 1.0), (60, 1, 0.5), (400, 2, 0.2), (1, 1, 0.5)],
)
def test_block_inference_matches_spark_ml(n_texts, n_partitions, batch_share):
    # The vocabulary is synthetic.
    rng = np.random.default_rng(2)
    vocabulary = [a + b for a in "aBcdéf" for b in "ghiJklmnoя"]
    rows = [
        (i, " ".join(rng.choice(vocabulary[i % 3 * 15 :][:30], 1 + i % 70)))
        for i in range(n_texts)
    ]
    texts_df = table("id int, text string", [*rows, (-1, None), (-2, "12 + 3")])
    result_df = extract_text_topics(
        texts_df, "id", "text", 3, N_SLOTS, max_iter=4, batch_share=batch_share
    )

    valid_df = (
        texts_df.where("id >= 0")
        .repartition(n_partitions, "id")
        .sortWithinPartitions("id")
    )
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=N_SLOTS)
    features_df = hashing_tf.transform(valid_df.withColumn("words", words("text")))
    model = LDA(
        k=3, maxIter=4, subsamplingRate=batch_share, learningOffset=1.0, seed=42
    ).fit(features_df)
    expected = to_sorted_pandas(
        model.transform(features_df).select(
            "id", vector_to_array("topicDistribution").alias("weights")
        )
    )

    actual = to_sorted_pandas(result_df)
    assert list(actual.n_words) == [1 + i % 70 for i in range(n_texts)]
    assert_close(np.stack(actual.topic_weights), np.stack(expected.weights), 1e-9)
    assert list(actual.top_topic) == list(np.stack(expected.weights).argmax(axis=1))
    assert get_executed_plan(result_df.select("*")).count("ArrowEvalPython") == 1


def test_texts_are_deduplicated_and_batched_within_block_size_limit(
    inference, monkeypatch
):
    sizes = []
    original_count_ratios = online_lda._count_ratios

    def spy_count_ratios(affinities, counts, topic_factors):
        sizes.append(affinities.size)
        return original_count_ratios(affinities, counts, topic_factors)

    def compute_evidence_and_step_sizes(*batches):
        sizes.clear()
        return compute_evidence(inference, *batches), list(sizes)

    monkeypatch.setattr(online_lda, "_count_ratios", spy_count_ratios)
    monkeypatch.setattr(online_lda, "BLOCK_NUMBERS", 20_000)
    texts = make_packed_texts(range(1, 301))
    unbatched, unbatched_sizes = compute_evidence_and_step_sizes(
        *[[text] for text in texts]
    )
    batched, batched_sizes = compute_evidence_and_step_sizes(texts)
    tripled, tripled_sizes = compute_evidence_and_step_sizes(
        [text for text in texts for _ in range(3)]
    )
    assert_close(batched, unbatched, 1e-10)
    assert_close(tripled, 3 * unbatched, 1e-10)
    assert (
        len(batched_sizes) < len(unbatched_sizes) / 10
        and max(batched_sizes) <= 20_000
        and tripled_sizes == batched_sizes
    )


def test_text_exceeding_block_size_is_not_truncated(inference, monkeypatch):
    monkeypatch.setattr(online_lda, "BLOCK_NUMBERS", 100)
    texts = make_packed_texts([500, 1, 40, 2])
    n_words = [np.frombuffer(text, "<i4")[1::2].sum() for text in texts]
    assert_close(
        inference.weights(texts, GUESS).sum(axis=1) - inference.prior.sum(), n_words
    )


def test_block_is_not_copied_when_some_texts_converge(inference, monkeypatch):
    blocks = []
    in_place_flags = []
    original_block = TopicInference._block
    original_step = TopicInference._step

    def spy_block(*args):
        blocks.append(original_block(*args))
        return blocks[-1]

    def spy_step(self, affinities, counts, weights):
        in_place_flags.append(np.shares_memory(affinities, blocks[-1][2]))
        return original_step(self, affinities, counts, weights)

    texts = make_packed_texts(range(1, 61))
    unbatched_weights = np.vstack([inference.weights([text], GUESS) for text in texts])
    monkeypatch.setattr(TopicInference, "_block", spy_block)
    monkeypatch.setattr(TopicInference, "_step", spy_step)
    assert_close(inference.weights(texts, GUESS), unbatched_weights, 1e-10)
    assert len(in_place_flags) > len(blocks) and all(in_place_flags)


def test_counts_are_packed_without_python_udf(spark):
    entries = [(0, 1), (255, 256), (65_535, 0x12345678), (2**31 - 2, 2**31 - 1)]
    vectors_df = spark.createDataFrame(
        [(Vectors.sparse(2**31 - 1, entries),)], ["counts"]
    )
    packed_df = vectors_df.select(pack_counts("counts"))
    assert "EvalPython" not in get_executed_plan(packed_df)
    assert packed_df.first()[0] == np.array(entries, "<i4").tobytes()

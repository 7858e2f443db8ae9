"""Tests for the language model's token counts, probability normalization and held-out performance."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from sensorloom.llm import queries
from sensorloom.llm.language_model import train_language_model
from sensorloom.llm.maxent import N_LEAVES, Examples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_close, assert_rows, data_folder, to_sorted_pandas


def tokenize(text: str | None) -> list:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def reference_scores(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((count + 0.5) / total) for count in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


def echoing(seed: int) -> str:
    """Generate synthetic text in which every third token depends only on the token two positions earlier."""
    rng = random.Random(seed)
    return " ".join(
        f"call{(word_id := rng.randrange(8))} noise{rng.randrange(500)} echo{word_id}"
        for _ in range(100)
    )


def test_base_scores_on_edge_cases_with_few_broadcast_tokens(many_partitions):
    rows = make_edge_case_rows(
        ["x" * 500, "ONE two", generate_text(1, 30_000), generate_text(2, 300)]
    )
    train_rows = rows[::2]
    model = train_language_model(
        documents(train_rows), hash_bits=8, broadcast_tokens=10
    )
    scores = model.score(documents(rows)).toArrow()
    assert_rows(scores.drop_columns("score"), reference_scores(rows, train_rows))
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_parallel_training_learns_skip_gram_regardless_of_partitioning():
    train_df = documents(enumerate(map(echoing, range(300))))
    held_out_df = documents([(0, echoing(-1))])
    model, repartitioned_model = (
        train_language_model(docs_df, hash_bits=10, syncs=2, tokens_per_learner=600)
        for docs_df in (train_df, train_df.repartition(5))
    )
    assert np.array_equal(model.softmax.weights, repartitioned_model.softmax.weights)
    optimal_score = 100 * math.log10(1 / 8 / 500)
    assert (
        optimal_score - 100 * math.log10(8)
        < model.score(held_out_df).first().score
        < optimal_score
    )

    context = Examples.from_texts(np.array([3, 40, 5, 0]), np.array([0, 4])).contexts[
        :, [3]
    ]
    leaves = np.flatnonzero(model.leaf_masses)
    leaf_examples = Examples(leaves, context.repeat(len(leaves), axis=1))
    assert_close(np.exp(model.softmax.log_probabilities(leaf_examples)).sum(), 1, 1e-5)
    assert_close(
        model.leaf_masses.sum(),
        model.n_tokens + 0.5 * (model.n_distinct + N_LEAVES // 2),
    )


def test_empty_tables():
    model = train_language_model(documents([]), hash_bits=8)
    assert model.score(documents([])).isEmpty()
    assert_rows(model.score(documents([(1, "a b")])).drop("score"), [(1, 3, 0, 0.0)])


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = read_stored_rows(size="sf0.01")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scores = queries.language_model_scores(spark, data_folder()).toArrow()
    assert_rows(
        scores.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        reference_scores(rows, train_rows),
    )
    held_out_df = to_sorted_pandas(scores).query("held_out")
    assert len(held_out_df) == len(rows) - len(train_rows)
    assert set(held_out_df.train_tokens) == {
        sum(len(tokenize(text)) for _, text in train_rows)
    }
    assert (
        held_out_df.score - held_out_df.base_score
    ).sum() / held_out_df.n_tokens.sum() > 0.1

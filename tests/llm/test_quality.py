"""Tests for text quality statistics and per-group robust covariance estimation."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm import queries
from sensorloom.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
    measure,
)
from sensorloom.llm.robust_covariance import (
    chi_squared_quantile,
    estimate_robust_covariance,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_close,
    assert_rows,
    data_folder,
    to_sorted_pandas,
    read_pandas,
    collect_sorted_rows,
    table,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def reference_counts(text: str | None) -> tuple:
    pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(pattern, line)]
    ngram_starts = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(" ".join(words[start : start + 8]), []).append(start)
    covered = {
        start + i
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for i in range(8)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        n_dup_lines,
        len(covered),
    )
    return *counts, len(words) < 20 or 100 * len(covered) > 30 * len(words)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(["a ", "a ", "b ", "a b a a ", "é#\n", "\n", "\v", "\x1c"]),
        max_size=60,
    ).map("".join)
)
def test_counts_match_reference(text):
    assert measure(text.encode())[:-1] == reference_counts(text)[:-1]


def test_counts_on_edge_case_texts():
    partly_repeated = (
        f"{generate_text(1, 9)} x {generate_text(1, 12)} {generate_text(2, 38)}"
    )
    texts = [
        "a " * 8,
        "a " * 9,
        "#é|\n \n#é|\n \n#é| ",
        partly_repeated,
        generate_text(3, 50_000),
    ]
    rows = make_edge_case_rows(texts)
    report = evaluate_quality(
        with_conflicting_columns(
            table(DOCUMENT_SCHEMA, [(*row, None, None) for row in rows])
        )
    )
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1], None)
        for doc_id, text in rows
    ]
    assert_rows(report, expected)


def test_filters_outliers_per_source():
    def generate_tabular_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    rows = [
        (doc_id, generate_text(doc_id, 80), "xx", "stories") for doc_id in range(60)
    ]
    rows += [
        (doc_id, generate_tabular_text(doc_id), "xx", None)
        for doc_id in range(100, 160)
    ]
    outliers = [(200, generate_text(200, 80), "xx", None)]
    outliers += [
        (doc_id, generate_tabular_text(0), "xx", "stories")
        for doc_id in range(300, 500)
    ]
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, [*rows, rows[0], *outliers, (None, None, None, None)])
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "lang", "source"), [*rows, rows[0]]
    )


def test_estimates_tolerate_one_third_outliers_regardless_of_block_size(
    many_partitions,
):
    rng = np.random.default_rng(1)
    covariance = np.array([[100.0, 60.0, 0.0], [60.0, 100.0, 0.0], [0.0, 0.0, 0.0]])
    points = [
        *rng.multivariate_normal([5, -5, 2], covariance, 4000),
        *rng.normal([60, -60, 2], 1, (2000, 3)),
    ]
    rows = [
        ("large", point_id, point.tolist()) for point_id, point in enumerate(points)
    ]
    rows += [("small", *row[1:]) for row in rows[:200]] + [("tiny", 0, [0.0, 0.0, 0.0])]
    points = table("group string, id bigint, point array<double>", rows)
    estimates = collect_sorted_rows(estimate_robust_covariance(points, 3))
    assert_rows(estimate_robust_covariance(points, 3, block_rows=500), estimates)
    (_, centre, precision), _ = estimates
    assert np.abs(np.array(centre) - [5, -5, 2]).max() < 0.6
    assert np.abs(np.linalg.inv(np.reshape(precision, (3, 3))) - covariance).max() < 15


def test_chi_squared_quantile_approximates_tabulated_value():
    assert_close(chi_squared_quantile(0.975, 7), 16.013, 0.005)


def test_empty_table_returns_no_rows():
    assert evaluate_quality(table(DOCUMENT_SCHEMA, [])).isEmpty()


def test_quality_query_matches_labels(spark):
    report = queries.quality_report(spark, data_folder()).toArrow()
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_stored_rows(size="sf0.01")
    ]
    assert_rows(report.select(["doc_id", *COUNT_COLUMNS, "base_failed"]), expected)
    labelled_df = (
        to_sorted_pandas(report)
        .merge(read_pandas(data_folder(), "labels"))
        .query("not base_failed")
    )
    assert labelled_df.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.01
    )

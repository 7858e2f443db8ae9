"""Tests that the SimHash, edit distance and embedding similarity joins match brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm import queries
from sensorloom.llm.edit_distance import is_within_edit_distance
from sensorloom.llm.embedding_dedup import (
    GRID_AXES,
    group_similar_embeddings,
    find_candidate_block_pairs,
)
from sensorloom.llm.line_dedup import EditTolerance, dedup_lines
from sensorloom.llm.linking import link_within_buckets, with_component_representatives
from sensorloom.llm.simhash import (
    drop_near_duplicates,
    grid_masks,
    link_fingerprints,
    group_by_simhash,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import INF, NAN, assert_rows, data_folder, collect_sorted_rows, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def label_connected_components(ids: list, edges) -> list:
    """Label each node with the smallest non-null ID in its component, or None. Edges are pairs of indices."""
    groups = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            for member in groups[src]:
                groups[member] = groups[src]
    return [
        min((ids[member] for member in group if ids[member] is not None), default=None)
        for group in groups
    ]


def find_hamming_pairs(fingerprints: list[int], max_distance: int = 3):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            label_connected_components(ids, find_hamming_pairs(fingerprints)),
        )
    )


def test_simhash_grouping_and_dedup_match_brute_force():
    rows = make_edge_case_rows(
        [generate_text(1, 900) + f" {generate_text(seed, 2)}" for seed in range(20)]
        + ["ONE", "a b c d", generate_text(2, 50)]
    )
    expected = reference_simhash_groups(rows)
    actual = collect_sorted_rows(group_by_simhash(documents(rows)))
    assert Counter(
        (doc_id, simhash % 2**64, group) for doc_id, simhash, group in actual
    ) == Counter(expected)
    deduped_df = drop_near_duplicates(documents(rows))
    assert deduped_df.columns == documents(rows).columns
    representatives = {
        row for row, (doc_id, _, group) in zip(rows, expected) if doc_id == group
    }
    assert_rows(deduped_df.select("doc_id", "text"), representatives)


def test_simhash_query(spark):
    expected = [
        (doc_id, f"{simhash:016x}", group)
        for doc_id, simhash, group in reference_simhash_groups(read_stored_rows())
    ]
    assert_rows(
        queries.simhash_near_duplicates(spark, data_folder("sf0.001")), expected
    )


@pytest.mark.parametrize("limit", [0, 3, 6])
def test_oversized_buckets_preserve_connected_components(many_partitions, limit):
    rng = random.Random(limit)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(5)]
    while len(fingerprints) < 500:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, limit + 2))
        )
        fingerprints.append((rng.choice(fingerprints) + 2**63 ^ flip_mask) - 2**63)
    fingerprints = sorted(set(fingerprints))
    edges = collect_sorted_rows(
        link_fingerprints(table("node bigint", zip(fingerprints)), limit, block_rows=8)
    )
    actual = label_connected_components(
        fingerprints, [(fingerprints.index(a), fingerprints.index(b)) for a, b in edges]
    )
    assert actual == label_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, limit)
    )


def test_fully_matching_bucket_is_linked_without_emitting_all_pairs(spark):
    nodes_df = spark.range(2000).selectExpr("0L AS bucket", "id AS node")
    edges_df = link_within_buckets(
        nodes_df, lambda _: lambda left, right: left < right, block_rows=500
    )
    assert edges_df.count() < 4 * 2000
    assert collect_sorted_rows(
        with_component_representatives(nodes_df, edges_df, "node")
        .select("leader")
        .distinct()
    ) == [(0,)]


def test_edge_count_is_linear_for_large_near_duplicate_cluster(spark):
    nodes_df = spark.range(10_000).selectExpr("0L AS bucket", "id AS node")
    edges_df = link_within_buckets(
        nodes_df, lambda _: lambda left, right: left < right, block_rows=50
    )
    assert edges_df.count() < 2 * 10_000
    assert collect_sorted_rows(
        with_component_representatives(nodes_df, edges_df, "node")
        .select("leader")
        .distinct()
    ) == [(0,)]


def test_links_single_match_nodes_in_oversized_bucket(spark, many_partitions):
    def make_matcher(entries):
        node, partner = (entries[name].to_numpy() for name in ("node", "partner"))
        return (
            lambda a, b: (np.maximum(node[a], node[b]) < 1000)
            | (partner[a] == node[b])
            | (partner[b] == node[a])
        )

    # Outside the 1,000-node clique, 20 nodes each match one clique member and another 20 form isolated pairs.
    partner_expr = "CASE WHEN id < 1000 THEN id WHEN id < 1020 THEN id - 500 ELSE id - id % 2 END AS partner"
    nodes_df = spark.range(1040).selectExpr("0L AS bucket", "id AS node", partner_expr)
    actual = with_component_representatives(
        nodes_df, link_within_buckets(nodes_df, make_matcher, block_rows=16), "node"
    )
    assert_rows(
        actual.select("node", "leader"),
        [(node, 0 if node < 1020 else node // 2 * 2) for node in range(1040)],
    )


@pytest.mark.parametrize("n_points", [10, 10**6, 10**8, 10**11])
def test_grid_masks_tolerate_three_bit_flips_at_any_scale(n_points):
    masks = grid_masks(n_points, 3)
    assert len(masks) < 250
    for segments in combinations(range(32), 3):
        assert any(
            not mask & sum(3 << 2 * segment for segment in segments) for mask in masks
        )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        index = rng.randrange(len(line) + 1)
        line = (
            line[:index] + rng.choice(["", *"abé😀"]) + line[index + rng.randrange(2) :]
        )
    return line


@settings(deadline=None, database=None, max_examples=1500)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_reference(source, target, max_distance):
    assert is_within_edit_distance(source, target, max_distance) == (
        edit_distance(source, target) <= max_distance
    )


@pytest.mark.parametrize(
    "tolerance",
    [EditTolerance(), EditTolerance(1, 5), EditTolerance(2, 2), EditTolerance(5, 3)],
)
def test_similar_lines_share_a_blocking_key(tolerance):
    def get_blocking_keys(line, only_segments):
        n_segments, substrings = tolerance.substrings(len(line))
        return {
            (index, line[span])
            for index, span in substrings[: n_segments if only_segments else None]
        }

    rng = random.Random(0)
    for _ in range(5000):
        line, n_edits = "".join(
            rng.choices("cdefghijk", k=rng.randint(2, 140))
        ), rng.randint(1, tolerance.max_edits)
        shorter, longer = sorted(
            [line, apply_random_edits(rng, line, n_edits)], key=len
        )
        if n_edits <= tolerance.edits(len(shorter)):
            assert get_blocking_keys(shorter, True) & get_blocking_keys(longer, False)
            assert is_within_edit_distance(shorter, longer, n_edits)


def test_line_dedup_matches_brute_force(many_partitions):
    rng = random.Random(3)
    lines = [generate_text(seed, 1 + seed).replace(" ", "-") for seed in range(8)]
    while len(lines) < 160:
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.randint(1, 4)) or "x"
        )
    texts = [rng.choices(lines, k=6) for _ in range(50)]
    line_ids = [(doc_id, line_no) for doc_id in range(50) for line_no in range(6)]
    all_lines = [line for text in texts for line in text]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(all_lines), 2)
        if abs(len(left) - len(right)) <= 3
        and edit_distance(left, right) <= min(3, len(left) // 10, len(right) // 10)
    ]
    representatives = dict(zip(line_ids, label_connected_components(line_ids, edges)))
    expected = []
    for doc_id, text in enumerate(texts):
        retained_lines = [
            line
            for i, line in enumerate(text)
            if representatives[doc_id, i] == (doc_id, i)
        ]
        n_edited = sum(
            line != all_lines[line_ids.index(representatives[doc_id, i])]
            for i, line in enumerate(text)
        )
        expected.append(
            (doc_id, "\n".join(retained_lines), 6, 6 - len(retained_lines), n_edited)
        )
    deduped_df = dedup_lines(documents(enumerate(map("\n".join, texts))), block_rows=4)
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed", "n_edited_removed"),
        expected,
    )


def test_line_dedup_handles_edge_cases():
    long_line = generate_text(5, 40_000)
    cases = [
        (None, "Yes.\nfrom a null id", "from a null id"),
        (1, None, None),
        (2, "", ""),
        (3, "Yes.\n\n \nNo.\n Yes.\r\n\n", "Yes.\n\n \nNo.\n\n"),
        (4, f"{long_line}\nNo.", long_line),
        (4, f"{long_line}\nNo.", long_line),
        (5, f"#{long_line[:9000]}{long_line[9001:]}#", ""),
        (6, f"##{long_line}##", ""),
        (7, f"{long_line}+++++", f"{long_line}+++++"),
    ]
    docs_df = documents([case[:2] for case in cases])
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == [
        *docs_df.columns,
        "n_lines",
        "n_removed",
        "n_edited_removed",
    ]
    assert_rows(
        deduped_df.select("doc_id", "text", "key"),
        [(doc_id, output, "extra") for doc_id, _, output in cases],
    )


def test_line_dedup_query_returns_unique_lines(spark):
    deduped_rows = collect_sorted_rows(
        queries.deduplicated_lines(spark, data_folder("sf0.001")), "text"
    )
    retained_lines = [
        line for (text,) in deduped_rows for line in text.split("\n") if line.strip()
    ]
    distinct_lines = {
        line for _, text in read_stored_rows() for line in text.split("\n")
    }
    assert len(deduped_rows) == len(read_stored_rows())
    assert (
        len(retained_lines)
        == len(set(retained_lines) & distinct_lines)
        > 0.95 * len(distinct_lines)
    )


def reference_embedding_groups(
    rows: list[tuple], threshold: float = 0.93
) -> list[tuple]:
    buckets = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            buckets.setdefault((label, len(vector)), []).append(index)
    edges = []
    for indices in buckets.values():
        matrix = np.array([rows[index][1] for index in indices], np.float32).astype(
            float
        )
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        edges += np.array(indices)[np.argwhere(is_similar)].tolist()
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    groups = label_connected_components(ids, edges)
    return [
        (vec_id, degree, group, vec_id == group)
        for vec_id, degree, group in zip(ids, degrees, groups)
    ]


@pytest.mark.parametrize("block_rows", [None, 40])
def test_embedding_groups_match_brute_force(block_rows):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(size=(1500, 7)).tolist(),
        *[[1.0] * 7] * 300,
        *rng.normal(size=(60, 3)).tolist(),
    ]
    vectors += [
        None,
        [],
        [0.0] * 7,
        [NAN] * 7,
        [INF, 1.0, 1.0],
        [None, 1.0, 1.0],
        [1e-40] * 7,
        [3e38] * 7,
    ] * 2
    rows = [
        (vec_id, vector, [0, 0, 0, 1, None][vec_id % 5])
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [rows[0], (None, *rows[1][1:]), (None, None, None)]
    actual = group_similar_embeddings(
        with_conflicting_columns(table(VECTOR_SCHEMA, rows)), block_rows=block_rows
    )
    assert_rows(actual, reference_embedding_groups(rows))


def test_prunes_distant_block_pairs(spark):
    blocks_df = spark.range(300).selectExpr(
        "id AS block", "'0' AS group", f"array_repeat(id / 10, {GRID_AXES}) AS point"
    )
    expected = [
        (block, neighbour)
        for block in range(300)
        for neighbour in (block, block + 1)
        if neighbour < 300
    ]
    assert_rows(find_candidate_block_pairs(blocks_df, 300, 0.93), expected)


def test_embedding_query(spark):
    rows = read_stored_rows("vec_id", "embedding", "label", name="embeddings")
    assert_rows(
        queries.embedding_near_duplicates(spark, data_folder("sf0.001")),
        reference_embedding_groups(rows),
    )


def test_single_vector_and_empty_tables():
    assert_rows(
        group_similar_embeddings(table(VECTOR_SCHEMA, [(1, [1.0], 0)])),
        [(1, 0, 1, True)],
    )
    assert group_similar_embeddings(table(VECTOR_SCHEMA, [])).isEmpty()
    assert group_by_simhash(documents([])).isEmpty()
    assert dedup_lines(documents([])).isEmpty()

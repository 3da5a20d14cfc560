"""Tests for embedding deduplication against a brute-force cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pytest

from ratehouse.llm.embedding_dedup import learn_rotation, find_near_duplicate_vectors
from tests.llm.made_up import label_connected_components, table, with_clashing_columns
from tests.support import to_multiset


def vectors(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id bigint, embedding array<double>", rows)
    )


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(4, 0.2, 16)
    rotations = [
        learn_rotation(points, 16, np.random.default_rng(1), iterations)
        for iterations in (0, 30)
    ]
    initial_error, final_error = (
        np.square(np.sign(points @ rotation) - points @ rotation).sum()
        for rotation in rotations
    )
    assert final_error < initial_error and np.allclose(
        rotations[1].T @ rotations[1], np.eye(16)
    )
    assert np.allclose((points @ rotations[1] > 0).mean(axis=0), 0.5, atol=0.05)


@pytest.mark.parametrize("block_size", [1024, 16])
def test_links_and_components_match_brute_force(spark, block_size):
    randn = np.random.default_rng(2).standard_normal
    base_vectors = randn((300, 48))
    angles = np.linspace(0, 2, 11)[:, None]
    chain = np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1]
    dense_cluster = base_vectors[0] + 0.05 * randn((150, 48))
    duplicates = np.tile(base_vectors[1], (40, 1))
    matrix = np.vstack(
        [
            base_vectors,
            9 * base_vectors[:60] + randn((60, 48)),
            chain,
            dense_cluster,
            duplicates,
        ]
    )
    adjacency = l2_normalise(matrix) @ l2_normalise(matrix).T >= 0.95
    component_ids = label_connected_components(len(matrix), zip(*np.nonzero(adjacency)))
    result_df = find_near_duplicate_vectors(
        vectors(spark, enumerate(matrix.tolist())), block_size=block_size
    )
    assert to_multiset(result_df) == {
        (n, adjacency[n].sum() - 1, component_ids[n], n == component_ids[n]): 1
        for n in range(len(matrix))
    }


@pytest.mark.parametrize("width, shift", [(64, 0.0), (300, 0.8)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, shift):
    randn = np.random.default_rng(3).standard_normal
    anchors = l2_normalise(randn((1000, width)) + shift)
    directions = randn((1000, width))
    directions = l2_normalise(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(1000) < 800, 0.950001, 0.949999)[:, None]
    matrix = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * directions]
    )
    result_df = find_near_duplicate_vectors(vectors(spark, enumerate(matrix.tolist())))
    link_counts = dict(result_df.select("vec_id", "n_links").collect())
    assert sum(link_counts[n] for n in range(800)) >= 0.98 * 800 and not any(
        link_counts[n] for n in range(800, 1000)
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1.0, 2.0, 0.0]),
        (None, [-5.0, 1.0]),
    ]
    expected = [(20, 2, 20, True)] * 2 + [
        (None, 2, 20, False),
        (21, 0, 21, True),
        (None, 0, None, True),
    ]
    result_df = find_near_duplicate_vectors(
        vectors(spark, [*enumerate(invalid_vectors), *rows])
    )
    assert to_multiset(result_df) == Counter(
        expected + [(n, 0, n, True) for n in range(len(invalid_vectors))]
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(vectors(spark, [])).count() == 0

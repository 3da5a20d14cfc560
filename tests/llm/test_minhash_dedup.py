"""Tests for DartMinHash similarity estimates and for near-duplicate clustering against an all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ratehouse.llm.minhash_dedup import (
    dart_minhash,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    label_connected_components,
    prose,
    words,
)
from tests.support import to_multiset


def brute_force_clusters(texts: list) -> list[int]:
    def count_shingles(text: str | None) -> Counter:
        tokens = (text or "").lower().split()
        return Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )

    def are_near_duplicates(left: Counter, right: Counter) -> bool:
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return overlap > 0 and overlap / (left.total() + right.total() - overlap) >= 0.8

    shingle_counts = list(map(count_shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    return label_connected_components(
        len(texts),
        (
            pair
            for pair in pairs
            if are_near_duplicates(shingle_counts[pair[0]], shingle_counts[pair[1]])
        ),
    )


@pytest.mark.parametrize("size, scale", [(3, 1.0), (40, 7.5), (5000, 2.0)])
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    weights = scale * rng.random((2, size))
    left_sig, right_sig = dart_minhash(
        np.tile(elements, 2), weights.ravel(), np.array([0, size, 2 * size]), 4096
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    empty_sig, reversed_sig = dart_minhash(
        elements[::-1], weights[0, ::-1], np.array([0, 0, size]), 4096
    )
    assert (reversed_sig == left_sig).all() and left_sig.all() and not empty_sig.any()


@pytest.mark.parametrize("block_weight", [1024, 8])
def test_clusters_match_brute_force(spark, block_weight):
    chain = [prose("chain", 300)]
    threshold_words = words("exact", 104)
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 5))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        *chain,
        *(
            " ".join(tokens)
            for tokens in (threshold_words, threshold_words[:84], threshold_words[21:])
        ),
        *(replace_random_words(prose("crowd", 200), n, 1) for n in range(60)),
        *(
            replace_random_words(prose("borderline", 200), n, 2 + n % 4)
            for n in range(50)
        ),
        *(f"{prose('common', 80)} {prose(n, 25)}" for n in range(40)),
        *[prose("copies", 50)] * 30,
        *("again " * count for count in (100, 110, 400)),
        *(replace_random_words(prose("long", 30_000), n, 50) for n in range(2)),
    ]
    result_df = find_near_duplicate_classes(
        make_documents_df(spark, enumerate(texts)), block_weight=block_weight
    )
    assert to_multiset(result_df) == {
        (n, cluster_id, n == cluster_id): 1
        for n, cluster_id in enumerate(brute_force_clusters(texts))
    }


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (prose(n, 100) for n in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, replace_random_words(text_a, 0, 1)),
        (5, text_b),
        (None, text_c),
        (None, text_d),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(5, text_a), (5, text_b), (None, text_c), (None, text_d)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0

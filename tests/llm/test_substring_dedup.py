"""Tests for substring deduplication against brute-force Python and SQL reference implementations."""

import re
from collections import Counter

import numpy as np
import pytest

from ratehouse.catalog import get_sql_statement
from ratehouse.llm.queries import repeated_passages
from ratehouse.llm.substring_dedup import (
    CountMinSketch,
    remove_repeated_passages,
    compute_task_sizes,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, prose, words
from tests.support import (
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    get_physical_plan,
    records,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    tokens_by_doc = [WORD_PATTERN.findall(text or "") for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        for tokens in tokens_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = Counter()
    for (doc_id, _), tokens, ngrams in zip(rows, tokens_by_doc, ngrams_by_doc):
        removed_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(window)
        }
        expected[
            doc_id,
            len(tokens),
            len(removed_positions),
            *(word for n, word in enumerate(tokens) if n not in removed_positions),
        ] += 1
    return expected


@pytest.mark.parametrize(
    "window, block_bytes, shard_windows",
    [(35, 4 << 20, 1 << 21), (35, 9000, 3000), (2, 30_000, 500)],
)
def test_removed_windows_match_brute_force(spark, window, block_bytes, shard_windows):
    min_length_passage = " ".join(words("a", 35))
    short_passage = " ".join(words("b", 34))
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(n, 40)} x{n} {prose('common', 60)} y{n}" for n in range(40)),
        *(
            f"u{n} {passage} v{n}"
            for n in range(2)
            for passage in (min_length_passage, short_passage)
        ),
        min_length_passage.replace(" ", "\t\r\n"),
        min_length_passage.upper(),
        f"{prose('twice', 50)} between {prose('twice', 50)}",
        "echo " * 36,
        "once " * 35,
        f"{prose('long', 40_000)} {min_length_passage}",
    ]
    rows = [*enumerate(texts), (None, prose(1, 99)), (3, prose("same id", 50))]
    rows += [(900, prose("hot", 45))] * 60 + [(901, "hot but short")] * 150
    deduplicated_rows = records(
        remove_repeated_passages(
            make_documents_df(spark, rows), window, block_bytes, shard_windows
        )
    )
    actual = Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            *WORD_PATTERN.findall(row["text"]),
        )
        for row in deduplicated_rows
    )
    assert actual == brute_force_dedup(rows, window)
    assert set(to_multiset(deduplicated_rows, "rest", "lot", "a.b")) == {("extra",) * 3}


def test_preserves_whitespace_between_remaining_words(spark):
    rows = [(1, " a\n\nb x y z c\td "), (2, "x y z"), (3, " left  alone\n"), (4, None)]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows), window=3)
    assert set(to_multiset(deduplicated_df, "doc_id", "text")) == {
        (1, "a\n\nb c\td"),
        (2, ""),
        (3, " left  alone\n"),
        (4, ""),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, prose(1, 80))]])
def test_removes_nothing_without_repeated_passages(spark, rows):
    assert to_multiset(
        remove_repeated_passages(make_documents_df(spark, rows)), "n_removed"
    ) == Counter([(0,)] * len(rows))


def test_merged_sketches_never_underestimate_and_identify_most_singleton_keys():
    keys = np.random.default_rng(0).integers(0, 200_000, 60_000).astype(np.uint32)
    distinct_keys, counts = np.unique_counts(keys)
    for width, min_singleton_recall in ((50, 0), (3 * len(keys), 0.98)):
        sketch = CountMinSketch(width)
        for batch in np.array_split(keys, 5):
            sketch.merge(*np.unique_counts(batch))
        assert (sketch.estimate(distinct_keys) >= counts).all()
        assert (
            sketch.estimate(distinct_keys[counts == 1]) == 1
        ).mean() >= min_singleton_recall


@pytest.mark.parametrize("corpus_bytes", [1, 10**9, 10**12, 10**13, 10**14])
def test_task_sizes_are_bounded_and_avoid_tiny_shuffle_records(corpus_bytes):
    block_bytes, shard_windows = compute_task_sizes(corpus_bytes)
    assert 4 << 20 <= block_bytes <= 64 << 20 and shard_windows <= 1 << 25
    assert block_bytes * shard_windows / corpus_bytes > 20


def test_query_matches_reference_sql_with_single_file_scan(spark, sample_dir):
    result_df = repeated_passages(spark, sample_dir)
    rows = [row.asDict() for row in result_df.collect()]
    assert_same_rows(
        rows, connect_duckdb(sample_dir).sql(get_sql_statement("repeated_passages"))
    )
    assert get_physical_plan(result_df).count("FileScan") == 1

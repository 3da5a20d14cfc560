"""Near-duplicate detection with DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each text is represented as a set of word shingles weighted by frequency. Two texts match if their weighted Jaccard
similarity (the sum of minimum weights divided by the sum of maximum weights) meets a threshold.

Each shingle's hash seeds random points ("darts") in a weight-by-rank plane, identical for every text. A dart is a
hit if it falls below the shingle's weight in that text. Each dart maps to one signature coordinate, which stores its
lowest-ranked hit, so the collision probability per coordinate equals the similarity. For k coordinates, this costs
one hash per shingle and about k ln k darts, compared with k hashes per shingle for standard MinHash.

Texts that share an LSH band are verified exactly. Each is first compared with the best-connected text in its buckets,
which resolves a group of any size in linear time. Pairs still unconnected within a bucket are compared afterwards.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    floor,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from ratehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mix64,
    segment_ids,
    slices_by_budget,
    concat_ranges,
    rolling_hashes,
    segment_sums,
)
from ratehouse.llm.buckets import BucketSearch
from ratehouse.llm.words import Words, map_texts, row_key, text_chunks, sanitize_text
from ratehouse.operators.components import find_component_roots
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.session import write_scratch_table

# Poisson(1) CDF scaled to the uint64 range. Maps the hash of a unit-area region to its dart count.
_POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2.0**64
).astype(np.uint64)
_DART_BATCH_SIZE = 1 << 16
_BYTES_PER_WEIGHT = 4096
_PREFILTER_STDDEVS = 5


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, coordinates: int
) -> np.ndarray:
    """Return the 64-bit fingerprint of each weighted set's lowest-ranked dart per coordinate, or zeros if it is empty.

    The weight-by-rank plane is divided into unit squares, which works best for weights near or above 1.
    """
    total_weights = segment_sums(weights.astype(float), offsets)
    level_counts = np.ceil(weights).astype(np.int64)
    levels = concat_ranges(0, level_counts)
    strip_hashes = mix64(np.repeat(elements, level_counts) + levels.view(np.uint64))
    residual_weights = np.repeat(weights, level_counts) - levels
    strip_offsets = lengths_to_offsets(level_counts)[offsets]
    strip_counts = np.diff(strip_offsets)
    min_ranks = np.full(len(total_weights) * coordinates, np.inf)
    signatures = np.zeros(len(min_ranks), np.uint64)

    def update_signatures(
        sets: np.ndarray, rank_start: np.ndarray, rank_end: np.ndarray
    ) -> None:
        """Update each set's signature with the darts in its rank range [`rank_start`, `rank_end`)."""
        set_ids = np.repeat(sets, rank_end - rank_start)
        base_ranks = concat_ranges(rank_start, rank_end - rank_start)
        strip_idx = concat_ranges(strip_offsets[set_ids], strip_counts[set_ids])
        interval_idx = segment_ids(strip_counts[set_ids])
        region_hashes = mix64(
            strip_hashes[strip_idx] + base_ranks.view(np.uint64)[interval_idx]
        )
        dart_counts = np.searchsorted(_POISSON_BOUNDS, region_hashes)
        region_idx = segment_ids(dart_counts)
        darts = mix64(
            region_hashes[region_idx] + concat_ranges(1, dart_counts).view(np.uint64)
        )
        interval_idx = interval_idx[region_idx]
        position_bits = mix64(darts)
        is_hit = (position_bits & 0xFFFF) < residual_weights[
            strip_idx[region_idx]
        ] * 2**16
        ranks = np.where(
            is_hit, base_ranks[interval_idx] + (position_bits >> 32) / 2**32, np.inf
        )
        slots = set_ids[interval_idx] * coordinates + (
            (darts >> 32) * coordinates >> 32
        ).view(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        min_idx = np.flatnonzero(is_hit & (ranks == min_ranks[slots]))
        signatures[slots[min_idx]] = darts[min_idx]

    pending = np.flatnonzero(total_weights)
    next_rank = np.zeros(len(total_weights), np.int64)
    target_hits = coordinates * (math.log(coordinates) + 1)
    while len(pending):
        rank_spans = np.ceil(target_hits / total_weights[pending]).astype(np.int64)
        for batch in slices_by_budget(
            rank_spans * strip_counts[pending], _DART_BATCH_SIZE
        ):
            update_signatures(
                pending[batch],
                next_rank[pending[batch]],
                next_rank[pending[batch]] + rank_spans[batch],
            )
        next_rank[pending] += rank_spans
        pending = pending[
            np.isinf(min_ranks.reshape(-1, coordinates)[pending]).any(axis=1)
        ]
        target_hits = 2 * coordinates
    return signatures.reshape(-1, coordinates)


def weighted_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct shingle hashes per text, with counts and offsets. A text under `size` words is one shingle."""
    words = Words.of(texts).lower()
    sizes = np.clip(words.counts, 1, size)
    counts = words.counts - sizes + 1
    shingles = rolling_hashes(
        words.hashes(),
        concat_ranges(words.bounds[:-1], counts),
        np.repeat(sizes, counts),
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _compute_signatures(size: int, coordinates: int, texts: pa.Array) -> pa.Array:
    return to_binary_array(
        dart_minhash(*weighted_shingles(texts, size), coordinates).astype(np.uint8)
    )


def _has_min_signature_matches(
    least: float, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return (one == other).sum(axis=1, dtype=np.int32) >= least


def _meets_jaccard_threshold(
    size: int, threshold: float, tile: pa.Table, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Check exact weighted Jaccard for pairs sorted by `one`, treating each shingle occurrence as its own element."""
    texts = tile["text"].combine_chunks()
    occurrences = []
    totals = []
    for chunk in text_chunks(texts):
        shingles, counts, offsets = weighted_shingles(texts[chunk], size)
        occurrences.append(
            np.repeat(shingles, counts) + concat_ranges(0, counts).view(np.uint64)
        )
        totals.append(segment_sums(counts, offsets))
    unique_hashes, elements = np.unique(
        np.concatenate(occurrences), return_inverse=True
    )
    totals = np.concatenate(totals)
    offsets = lengths_to_offsets(totals)
    in_left = np.zeros(len(unique_hashes), bool)
    intersection = np.zeros(len(one), np.int64)
    for row, start, count in zip(
        *np.unique(one, return_index=True, return_counts=True)
    ):
        left_elements = elements[offsets[row] : offsets[row + 1]]
        right_rows = other[start : start + count]
        in_left[left_elements] = True
        right_elements = elements[
            concat_ranges(offsets[right_rows], totals[right_rows])
        ]
        intersection[start : start + count] = segment_sums(
            in_left[right_elements], lengths_to_offsets(totals[right_rows])
        )
        in_left[left_elements] = False
    union = totals[one] + totals[other] - intersection
    return (union == 0) | (intersection / np.maximum(union, 1) >= threshold)


def _assign_representatives(
    docs_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_width: int = 6,
    block_weight: int = 1024,
) -> DataFrame:
    """Map each row's `key` to the key of its duplicate class's representative (`keeper`)."""
    coordinates = bands * band_width
    min_matches = coordinates * threshold - _PREFILTER_STDDEVS * math.sqrt(
        coordinates * threshold * (1 - threshold)
    )
    prefilter = partial(_has_min_signature_matches, min_matches)
    verify = partial(_meets_jaccard_threshold, shingle_words, threshold)
    search = BucketSearch(bands, band_width, prefilter, verify, block_weight)

    signatures_df = docs_df.select(
        row_key().alias("key"),
        unhex(sha2(sanitize_text(), 256)).alias("digest"),
        (1 + floor(octet_length(sanitize_text()) / _BYTES_PER_WEIGHT)).alias("weight"),
        map_texts(
            partial(_compute_signatures, shingle_words, coordinates), "binary"
        ).alias("sketch"),
    )
    signatures_df = write_scratch_table(signatures_df, "signatures")
    min_key_expr = "min(struct(key.id IS NULL AS lacks_id, key)) AS first"
    distinct_df = aggregate_by(
        signatures_df,
        ["digest", "weight", "sketch"],
        min_key_expr,
        "count(*) AS copies",
    )
    nodes_df = write_scratch_table(
        distinct_df.withColumn("node", monotonically_increasing_id()), "texts"
    )
    members_df = write_scratch_table(search.memberships(nodes_df), "buckets")

    candidates_df = nodes_df.join(members_df, "node", "left_semi").select(
        "first.key", "node", "sketch", "copies"
    )
    texts_df = docs_df.select(
        row_key().alias("key"), sanitize_text().alias("text")
    ).join(candidates_df, "key")
    texts_df = write_scratch_table(
        texts_df.drop("key").dropDuplicates(["node"]), "candidates"
    )

    clusters_df = search.clans(members_df, texts_df)
    roots_df = find_component_roots(
        search.links(members_df, texts_df, clusters_df)
        .drop("links")
        .union(clusters_df),
        "node",
        "root",
    )

    nodes_df = nodes_df.join(roots_df, "node", "left").selectExpr(
        "digest", "first", "nvl(root, node) AS root"
    )
    representatives_df = join_group_aggregates(
        nodes_df, aggregate_by(nodes_df, ["root"], "min(first).key AS keeper"), ["root"]
    )
    return signatures_df.join(representatives_df, "digest").select("key", "keeper")


def find_near_duplicate_classes(docs_df: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (lowest id in its connected component) and `kept` (the two are equal).

    Words are lowercased, and a text shorter than a shingle counts as one shingle. Null, empty and blank texts form
    one class. Duplicate rows share a class, and `class_id` is null only if no member has an id.

    Options: `threshold` (0.8) and `shingle_words` (5); `bands` (32) of `band_width` (6) coordinates, giving a false
    negative rate of 0.00006 at similarity 0.8 and 0.0000003 at 0.85, regardless of table size; and
    `block_weight` (1024), which limits a task to about twice that many texts, or 8 kB of text per unit of weight.
    """
    return _assign_representatives(docs_df, **options).selectExpr(
        "key.id AS doc_id", "keeper.id AS class_id", "key = keeper AS kept"
    )


def drop_near_duplicates(docs_df: DataFrame, **options) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per `find_near_duplicate_classes` class, with all columns."""
    representatives_df = (
        _assign_representatives(docs_df, **options).where("key = keeper").select("key")
    )
    retained_df = docs_df.select(row_key().alias("key"), struct("*").alias("row")).join(
        representatives_df, "key", "left_semi"
    )
    return retained_df.dropDuplicates(["key"]).select("row.*")

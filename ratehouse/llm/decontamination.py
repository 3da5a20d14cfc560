"""Detect benchmark items in documents by greedy string tiling, even if their parts have been reordered.

A seed is an n-gram of `min_match` words. One scan reduces each document to an excerpt: the words of its seeds that
pass a fixed-size Bloom filter built from the benchmark. Excerpts are joined to the items on their seeds. Pairs whose
shared seeds could cover enough of the item are tiled (Wise, "String Similarity via Greedy String Tiling and
Running Karp-Rabin Matching", 1993). Neither the documents nor the benchmark are broadcast or collected.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, shiftrightunsigned, struct

from ratehouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    rolling_hashes,
    segment_sums,
)
from ratehouse.llm.memory import with_memory_release
from ratehouse.llm.words import Words, row_key, text_chunks, sanitize_text
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.session import write_scratch_table

_EXCERPT_SCHEMA = "key struct<id: bigint, text_hash: bigint>, seeds array<bigint>, words array<bigint>, places array<bigint>"
_TILES_TYPE = "array<struct<item_word: bigint, doc_word: bigint, length: bigint>>"
_BLOOM_SLOT_BITS = 21
_INITIAL_SEARCH_LENGTH = 20
_COMMON_PHRASE_ITEM_THRESHOLD = 16


def _unmarked_windows(
    words: np.ndarray, marked: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    """Return the start index and Karp-Rabin hash of each window of `length` unmarked words."""
    marked_cumsum = lengths_to_offsets(marked)
    starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
    return zip(starts.tolist(), rolling_hashes(words, starts, length).tolist())


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles (item start, document start, length) shared by two arrays of word hashes.

    Repeatedly marks the longest match of unmarked words, breaking ties by earliest position, until no match of at
    least `min_match` words remains. Each word on either side therefore belongs to at most one tile.
    """
    item_marked = np.zeros(len(item), bool)
    doc_marked = np.zeros(len(doc), bool)
    tiles = []

    def match_unmarked(item_start: int, doc_start: int, span: int) -> np.ndarray:
        item_slice = slice(item_start, item_start + span)
        doc_slice = slice(doc_start, doc_start + span)
        return (
            (item[item_slice] == doc[doc_slice])
            & ~item_marked[item_slice]
            & ~doc_marked[doc_slice]
        )

    search_length = 2 * max(min(_INITIAL_SEARCH_LENGTH, len(item)), min_match)
    while search_length > min_match and not item_marked.all():
        search_length = max(search_length // 2, min_match)
        starts_by_hash = defaultdict(list)
        matches = []
        diagonal_ends = {}
        for doc_start, window_hash in _unmarked_windows(doc, doc_marked, search_length):
            starts_by_hash[window_hash].append(doc_start)
        for item_start, window_hash in _unmarked_windows(
            item, item_marked, search_length
        ):
            for doc_start in starts_by_hash.get(window_hash, ()):
                if diagonal_ends.get(doc_start - item_start, 0) <= item_start:
                    size = int(
                        np.append(
                            match_unmarked(
                                item_start,
                                doc_start,
                                min(len(item) - item_start, len(doc) - doc_start),
                            ),
                            False,
                        ).argmin()
                    )
                    diagonal_ends[doc_start - item_start] = item_start + size
                    heapq.heappush(matches, (-size, item_start, doc_start))
        while matches and -matches[0][0] >= search_length:
            size, item_start, doc_start = heapq.heappop(matches)
            match_mask = match_unmarked(item_start, doc_start, -size)
            if match_mask.all():
                item_marked[item_start : item_start - size] = doc_marked[
                    doc_start : doc_start - size
                ] = True
                tiles.append((item_start, doc_start, -size))
                continue
            for start, end in (
                np.flatnonzero(np.diff(match_mask, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                heapq.heappush(
                    matches, (start - end, item_start + start, doc_start + start)
                )
    return tiles


def _bloom_masks(seeds: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << (seeds & 63)) | (np.uint64(1) << (seeds >> 6 & 63))


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a 16 MB Bloom filter with two bits per seed. Saturation adds shuffle but does not change results."""
    slot = shiftrightunsigned("seed", 64 - _BLOOM_SLOT_BITS).alias("slot")
    mask_expr = "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))) AS mask"
    slot_masks = aggregate_by(seeds, [slot], mask_expr).toArrow()
    slots = np.zeros(1 << _BLOOM_SLOT_BITS, np.uint64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy().view(np.uint64)
    return seeds.sparkSession.sparkContext.broadcast(slots)


def _extract_excerpt_batches(
    min_match: int, bloom: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            words = Words.of(batch["text"][chunk]).plain()
            hashes, (starts, counts) = words.hashes(), words.windows(min_match)
            seeds = rolling_hashes(hashes, starts, min_match)
            if bloom:
                masks = _bloom_masks(seeds)
                in_bloom = (
                    bloom.value[(seeds >> 64 - _BLOOM_SLOT_BITS).view(np.int64)] & masks
                ) == masks
                seeds = seeds[in_bloom]
                starts = starts[in_bloom]
                counts = segment_sums(in_bloom, lengths_to_offsets(counts))
            positions = np.unique_counts(starts[:, None] + np.arange(min_match)).values
            offsets = np.searchsorted(positions, words.bounds)
            excerpts = {
                "key": batch["key"][chunk],
                "seeds": to_list_array(
                    seeds.view(np.int64), lengths_to_offsets(counts)
                ),
                "words": to_list_array(hashes[positions].view(np.int64), offsets),
                "places": to_list_array(
                    positions - np.repeat(words.bounds[:-1], np.diff(offsets)), offsets
                ),
            }
            yield pa.record_batch(excerpts).filter(counts > 0)


def _extract_excerpts(
    df: DataFrame, id_column: str, min_match: int, bloom: Broadcast | None = None
) -> DataFrame:
    """Return the seeds that pass `bloom`, with their word hashes and positions, for each distinct row that has any."""
    texts = df.select(row_key(id_column).alias("key"), sanitize_text().alias("text"))
    excerpts = texts.mapInArrow(
        with_memory_release(_extract_excerpt_batches, min_match, bloom), _EXCERPT_SCHEMA
    )
    return write_scratch_table(excerpts.dropDuplicates(["key"]), "excerpts")


def _tile_pair(
    item: pa.ListScalar,
    excerpt: pa.ListScalar,
    positions: pa.ListScalar,
    min_match: int,
) -> list[tuple]:
    item, excerpt, positions = (
        scalar.values.to_numpy() for scalar in (item, excerpt, positions)
    )
    # Insert a sentinel hash that matches no word at each gap in the excerpt, so tiles cannot span omitted text.
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    excerpt, positions = np.insert(excerpt, gaps, 0), np.insert(positions, gaps, -1)
    tiles = greedy_string_tiling(
        item.view(np.uint64), excerpt.view(np.uint64), min_match
    )
    return [
        (item_start, positions[excerpt_start], size)
        for item_start, excerpt_start, size in sorted(tiles)
    ]


def find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Match documents to benchmark items (`item_id`, `text`) where tiles cover at least `min_coverage` of the item.

    Columns: `doc_id`, `item_id`, `coverage`, `tiles` (zero-based word positions) and the row's `key`. Matching ignores
    case and punctuation, and a tile has at least `min_match` words, so null, empty and shorter texts never match.
    Duplicate rows in either table count once, and rows with the same id but different text are evaluated separately.
    """

    def build_coverage_condition(starts_expr: str) -> str:
        positions_expr = f"flatten(transform({starts_expr}, start -> sequence(start, start + {min_match - 1})))"
        return f"size(array_distinct({positions_expr})) / length >= {min_coverage}D"

    items = _extract_excerpts(benchmark, "item_id", min_match).selectExpr(
        "key AS item", "seeds", "words AS item_words"
    )
    seeds = items.selectExpr(
        "item", "size(item_words) AS length", "posexplode(seeds) AS (start, seed)"
    )
    excerpts = _extract_excerpts(docs, "doc_id", min_match, _build_bloom_filter(seeds))

    # A phrase common to many items would fan out the join for each document containing it. If such phrases alone
    # cannot reach `min_coverage` for an item, exclude them from the join and assume that they match.
    common_seeds = aggregate_by(seeds, ["seed"], "count(*) AS uses").where(
        f"uses > {_COMMON_PHRASE_ITEM_THRESHOLD}"
    )
    common_seeds = join_group_aggregates(seeds, common_seeds, ["seed"])
    common_starts = aggregate_by(
        common_seeds, ["item", "length"], "collect_list(start) AS granted"
    )
    items = items.join(
        common_starts.where(f"NOT {build_coverage_condition('granted')}").drop(
            "length"
        ),
        "item",
        "left",
    )
    items = items.withColumns(
        {"granted": expr("nvl(granted, array())"), "length": F.size("item_words")}
    )
    items = write_scratch_table(items, "items")
    join_seeds = items.selectExpr(
        "item", "granted", "posexplode(seeds) AS (start, seed)"
    )
    join_seeds = join_seeds.where("NOT array_contains(granted, start)").drop("granted")

    shared_seeds = excerpts.selectExpr(
        "key", "explode(array_distinct(seeds)) AS seed"
    ).join(join_seeds, "seed")
    pairs = aggregate_by(
        shared_seeds, ["key", "item"], "collect_list(start) AS starts"
    ).join(items.drop("seeds"), "item")
    pairs = pairs.where(build_coverage_condition("concat(starts, granted)")).join(
        excerpts.drop("seeds"), "key"
    )

    @arrow_udf(_TILES_TYPE)
    def compute_tiles(
        item_words: pa.Array, words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tile_type = pa.struct(
            dict.fromkeys(("item_word", "doc_word", "length"), pa.int64())
        )
        return pa.array(
            [
                _tile_pair(*pair, min_match)
                for pair in zip(item_words, words, positions)
            ],
            pa.list_(tile_type),
        )

    # Mark the UDF nondeterministic so that it runs once and the optimiser does not inline it into the filter below.
    tiled = pairs.withColumn(
        "tiles", compute_tiles.asNondeterministic()("item_words", "words", "places")
    )
    coverage_expr = "aggregate(tiles.length, 0L, (total, size) -> total + size) / length AS coverage"
    scored_pairs = tiled.selectExpr(
        "key.id AS doc_id", "item.id AS item_id", coverage_expr, "tiles", "key"
    )
    return write_scratch_table(
        scored_pairs.where(col("coverage") >= min_coverage), "tiles"
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count, and the item and coverage of its best match.

    Ties go to the smallest `item_id`. A clean row has `n_items` 0, a null `item_id` and a `coverage` of 0.
    """
    best_match_expr = "min(struct(-coverage AS lack, item_id)) AS best"
    match_stats = aggregate_by(
        find_contaminated_pairs(docs, benchmark, **options),
        ["key"],
        "count(*) AS n_items",
        best_match_expr,
    )
    return join_group_aggregates(
        docs.select(row_key().alias("key")), match_stats, ["key"], "left"
    ).selectExpr(
        "key.id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.item_id",
        "nvl(-best.lack, 0) AS coverage",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by `find_contaminated_pairs`, keeping all columns."""
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(
        find_contaminated_pairs(docs, benchmark, **options).select("key"),
        "key",
        "left_anti",
    ).select("row.*")

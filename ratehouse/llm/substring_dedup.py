"""Exact substring deduplication with a count-min sketch prefilter.

Documents are partitioned into blocks of bounded size, and sliding word windows are hash-partitioned into shards.

1. Each block sketches its windows. Each shard merges its part of every block's sketch into one count-min sketch
   (Cormode and Muthukrishnan, 2005) and reports the candidate duplicates back to each block. A count-min sketch
   never underestimates, so there are no false negatives.
2. Only the candidates are shuffled again, as 128-bit fingerprints, and counted exactly.
3. Each block removes the words covered by confirmed duplicate windows.

The sketch scales with the corpus by adding shards and is never collected or broadcast. Each block emits a distinct
window only once, so very frequent passages do not cause skew. Shuffle cost is 4 bytes per window in the first
pass, 16 bytes per candidate in the second, and one bit per key for responses. Texts are shuffled once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, struct, xxhash64

from ratehouse.llm.arrays import lengths_to_offsets, mix64, rolling_hashes, segment_sums
from ratehouse.llm.memory import returning_memory
from ratehouse.llm.words import WHITE_SPACE, Words, bytes_isin, sanitize_text
from ratehouse.operators.frames import aggregate_by
from ratehouse.session import checkpoint, get_parallelism

_BYTES_PER_WORD = 6
_BLOCKS_PER_TASK = 3
_BYTES_PER_ROW = 64
_SKETCH_HEAVY_ROWS = 1000
_BLOCK_BYTES, _SHARD_WINDOWS = 4 << 20, 1 << 21
_WINDOWS_PER_QUESTION, _MAX_GROWTH = 32, 16
_REQUEST_SCHEMA = (
    "block bigint, shard bigint, keys binary, twice binary, answers array<binary>"
)
_RESPONSE_SCHEMA = "block bigint, shard bigint, answers array<binary>"


class CountMinSketch:
    """Approximate frequency counter. Each key increments one counter per row, and its estimate is their minimum."""

    def __init__(self, width: int, depth: int = 4):
        self._counters = np.zeros((depth, width), np.uint32)

    def _columns(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (
            (mix64(keys.astype(np.uint64) + (row << 32)) >> 32)
            * self._counters.shape[1]
            >> 32
        ).view(np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge a sparse sketch, given as 32-bit keys and their counts."""
        for row, counters in enumerate(self._counters):
            np.add.at(counters, self._columns(keys, row), counts.astype(np.uint32))

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.min(
            [
                counters[self._columns(keys, row)]
                for row, counters in enumerate(self._counters)
            ],
            axis=0,
        )


def _assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so sorting by hash also sorts by shard."""
    return ((hashes >> 32) * num_shards) >> 32


def _pack_flags(flags: np.ndarray) -> bytes:
    """Pack flags into a bitmap, prefixed with one byte holding the number of trailing padding bits."""
    return bytes([-len(flags) % 8]) + np.packbits(flags).tobytes()


def _unpack_flags(packed: bytes) -> np.ndarray:
    bits = np.frombuffer(packed, np.uint8)[1:]
    return np.unpackbits(bits, count=8 * len(bits) - packed[0]).view(bool)


def _distinct_rows(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a two-column matrix and each input row's index into them."""
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    sorted_pairs = pairs[order]
    is_new = np.ones(len(pairs), bool)
    is_new[1:] = (sorted_pairs[1:, 0] != sorted_pairs[:-1, 0]) | (
        sorted_pairs[1:, 1] != sorted_pairs[:-1, 1]
    )
    inverse = np.empty(len(pairs), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_pairs[is_new], inverse


class _Block:
    """The candidate duplicate windows in a block of texts, filtered by the shard responses received so far.

    Distinct keys are sorted by shard and value. This order is independent of the input row order, so a response
    only needs one flag per key.
    """

    def __init__(
        self,
        docs: pa.Table,
        window: int,
        num_shards: int,
        responses: pa.Table | None = None,
    ):
        self._docs = docs
        self._window = window
        self._words = Words.of(docs["text"].combine_chunks())
        self._starts = self._words.windows(window)[0]
        first_word_hashes, second_word_hashes = (
            digests[self._words.ids] for digests in self._words.digests()
        )
        first_hashes = rolling_hashes(first_word_hashes, self._starts, window)
        sharded_keys, self._places = np.unique(
            (_assign_shards(first_hashes, num_shards) << 32)
            | (first_hashes & 0xFFFFFFFF),
            return_inverse=True,
        )
        self._keys = sharded_keys.astype(np.uint32)
        self._key_shards = sharded_keys >> 32
        self._asked = np.unique_counts(self._key_shards).values
        self._answers = (
            [[]] * len(self._asked)
            if responses is None
            else responses.sort_by("shard")["answers"].to_pylist()
        )

        masks_by_pass = [
            np.concatenate(list(map(_unpack_flags, bitmaps)))
            for bitmaps in zip(*self._answers)
        ]
        if masks_by_pass:
            is_candidate = masks_by_pass[0][self._places]
            self._starts = self._starts[is_candidate]
            second_hashes = rolling_hashes(second_word_hashes, self._starts, window)
            self._keys, self._places = _distinct_rows(
                np.column_stack([first_hashes[is_candidate], second_hashes])
            )
            self._key_shards = _assign_shards(self._keys[:, 0], num_shards)
        if len(masks_by_pass) == 2:
            self._starts = self._starts[masks_by_pass[1][self._places]]

    def questions(self) -> pa.Table:
        """Build one request per shard with its keys, within-block duplicate flags and previous responses."""
        is_duplicate = np.bincount(self._places, minlength=len(self._keys)) > 1
        shard_slices = list(
            map(
                slice,
                *(
                    np.searchsorted(self._key_shards, self._asked, side)
                    for side in ("left", "right")
                ),
            )
        )
        return pa.table(
            {
                "block": self._docs["block"].take(
                    np.zeros(len(shard_slices), np.int64)
                ),
                "shard": self._asked.astype(np.int64),
                "keys": pa.array(
                    [self._keys[shard_slice].tobytes() for shard_slice in shard_slices],
                    pa.binary(),
                ),
                "twice": pa.array(
                    [
                        _pack_flags(is_duplicate[shard_slice])
                        for shard_slice in shard_slices
                    ],
                    pa.binary(),
                ),
                "answers": pa.array(self._answers, pa.list_(pa.binary())),
            }
        )

    def cut(self) -> pa.Table:
        """Return the block's rows after removing the words covered by the remaining windows."""
        offsets = self._words.bounds
        texts = self._docs["text"].cast(pa.binary()).to_pylist()
        coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
        coverage_deltas[self._starts] += 1
        coverage_deltas[self._starts + self._window] -= 1
        remove_mask = coverage_deltas[:-1].cumsum(dtype=np.int32) > 0
        removed_counts = segment_sums(remove_mask, offsets)
        for row in np.flatnonzero(removed_counts):
            texts[row] = _remove_words(
                texts[row], remove_mask[offsets[row] : offsets[row + 1]]
            )
        deduplicated = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.table(
            {
                "rest": self._docs["rest"],
                "text": deduplicated,
                "n_words": self._words.counts,
                "n_removed": removed_counts,
            }
        )


def _remove_words(text: bytes, remove_mask: np.ndarray) -> bytes:
    """Remove the masked words, preserving the whitespace after each remaining word except the last."""
    data = np.frombuffer(text.lstrip(WHITE_SPACE), np.uint8)
    is_whitespace = bytes_isin(data, WHITE_SPACE)
    starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]) + 1
    return (
        data[np.repeat(~remove_mask, np.diff(starts, prepend=0, append=len(data)))]
        .tobytes()
        .rstrip(WHITE_SPACE)
    )


def _asked(questions: pa.Table) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Unpack requests into concatenated keys, within-block key counts (capped at 2) and per-block offsets."""
    duplicate_flags = list(map(_unpack_flags, questions["twice"].to_pylist()))
    counts = np.concatenate(duplicate_flags).astype(np.uint8) + 1
    return (
        b"".join(questions["keys"].to_pylist()),
        counts,
        lengths_to_offsets(list(map(len, duplicate_flags))),
    )


def _build_responses(
    questions: pa.Table, is_duplicate: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    previous_responses = questions["answers"].to_pylist()
    responses = [
        [*previous, _pack_flags(flags)]
        for previous, flags in zip(
            previous_responses, np.split(is_duplicate, offsets[1:-1])
        )
    ]
    return pa.table(
        {"block": questions["block"], "shard": questions["shard"], "answers": responses}
    )


def _estimate_repeats(questions: pa.Table) -> pa.Table:
    key_bytes, counts, offsets = _asked(questions)
    keys = np.frombuffer(key_bytes, np.uint32)
    sketch = CountMinSketch(width=3 * len(keys))
    sketch.merge(keys, counts)
    return _build_responses(questions, sketch.estimate(keys) > 1, offsets)


def _confirm_repeats(questions: pa.Table) -> pa.Table:
    key_bytes, counts, offsets = _asked(questions)
    _, group_ids = _distinct_rows(np.frombuffer(key_bytes, np.uint64).reshape(-1, 2))
    return _build_responses(
        questions, np.bincount(group_ids, counts)[group_ids] > 1, offsets
    )


def _remove_repeats(
    df: DataFrame, window: int, num_blocks: int, num_shards: int
) -> DataFrame:
    def sketch_block(docs: pa.Table) -> pa.Table:
        with returning_memory():
            return _Block(docs, window, num_shards).questions()

    def fingerprint_candidates(docs: pa.Table, responses: pa.Table) -> pa.Table:
        with returning_memory():
            return _Block(docs, window, num_shards, responses).questions()

    def remove_duplicates(docs: pa.Table, responses: pa.Table) -> pa.Table:
        with returning_memory():
            return _Block(docs, window, num_shards, responses).cut()

    num_partitions = max(
        get_parallelism(df.sparkSession), num_blocks // _BLOCKS_PER_TASK
    )

    def group_by(input_df: DataFrame, key: str):
        return input_df.repartition(num_partitions, key).groupBy(key)

    output_schema = df.selectExpr(
        "rest", "text", "0L AS n_words", "0L AS n_removed"
    ).schema.toNullable()

    def group_texts_by_block():
        block = pmod("lot", lit(num_blocks))
        rest = col("rest").cast(output_schema["rest"].dataType)
        return group_by(
            df.select(
                block.alias("block"), col("text").alias("text"), rest.alias("rest")
            ),
            "block",
        )

    # Keep all three passes over the blocks in one query plan so they reuse a single shuffle of the texts.
    sketches = group_texts_by_block().applyInArrow(sketch_block, _REQUEST_SCHEMA)
    estimates = group_by(sketches, "shard").applyInArrow(
        _estimate_repeats, _RESPONSE_SCHEMA
    )
    candidates = (
        group_texts_by_block()
        .cogroup(group_by(estimates, "block"))
        .applyInArrow(fingerprint_candidates, _REQUEST_SCHEMA)
    )
    duplicates = group_by(candidates, "shard").applyInArrow(
        _confirm_repeats, _RESPONSE_SCHEMA
    )
    return (
        group_texts_by_block()
        .cogroup(group_by(duplicates, "block"))
        .applyInArrow(remove_duplicates, output_schema)
    )


def compute_task_sizes(corpus_bytes: int) -> tuple[int, int]:
    """Return the target text bytes per block and windows per shard for a given corpus size.

    Each block sends one request row to each shard, so with fixed sizes the row count would grow quadratically with
    the corpus until each row held a single window. Above 256 GB, both sizes scale with the square root of the corpus
    size to maintain 32 windows per row. They are capped at 64 MB and 2**25 windows, which uses a few GB per task
    and gives 22 windows per row at 100 TB.
    """
    windows_per_request = _BLOCK_BYTES * _SHARD_WINDOWS / corpus_bytes
    scale_factor = min(
        max(math.sqrt(_WINDOWS_PER_QUESTION / windows_per_request), 1), _MAX_GROWTH
    )
    return int(scale_factor * _BLOCK_BYTES), int(scale_factor * _SHARD_WINDOWS)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    block_bytes: int | None = None,
    shard_windows: int | None = None,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and all
    occurrences are removed, including the first. `text` is replaced, and `n_words` and `n_removed` are added or
    replaced. Whitespace between the remaining words is preserved. Texts with no duplicates or fewer than `window`
    words are unchanged, and null texts become empty strings. Duplicate rows count as separate occurrences.

    A task holds about `block_bytes` of whole texts, or the keys of `shard_windows` windows, in memory at a time.
    Defaults come from `compute_task_sizes`; smaller values use less memory but shuffle more data. Neither setting
    affects the result.
    """
    docs = docs.drop("n_words", "n_removed")
    passthrough_cols = [name for name in docs.columns if name != "text"]
    hashed_docs = docs.select(
        xxhash64("doc_id", "text").alias("lot"),
        sanitize_text().alias("text"),
        struct(*(f"`{name}`" for name in passthrough_cols)).alias("rest"),
    )
    key_stats = checkpoint(
        aggregate_by(
            hashed_docs,
            ["lot"],
            f"sum(octet_length(text) + {_BYTES_PER_ROW}) AS bytes",
            "count(*) AS n",
        )
    )
    corpus_bytes = key_stats.selectExpr("nvl(sum(bytes), 1)").first()[0]
    default_block_bytes, default_shard_windows = compute_task_sizes(corpus_bytes)
    block_bytes = block_bytes or default_block_bytes
    shard_windows = shard_windows or default_shard_windows
    num_blocks = math.ceil(corpus_bytes / block_bytes)
    num_shards = math.ceil(corpus_bytes / _BYTES_PER_WORD / shard_windows)

    hot_key_stats = (
        key_stats.where(f"n > 1 AND bytes > {block_bytes}")
        .orderBy(desc("bytes"), "lot")
        .limit(_SKETCH_HEAVY_ROWS)
    )
    if hot_keys := [row.lot for row in hot_key_stats.collect()]:
        # To avoid skew, rows duplicated often enough to overflow a block are processed without a shuffle.
        # Two placeholder copies are shuffled instead, so their windows still count as duplicates.
        hot_docs = hashed_docs.where(col("lot").isin(hot_keys))
        word_count_sql = r"bigint(regexp_count(text, r'[^\x20\x09-\x0D]+'))"
        placeholders = hot_docs.select("lot", "text").distinct()
        hashed_docs = hashed_docs.where(~col("lot").isin(hot_keys)).unionByName(
            placeholders.union(placeholders), allowMissingColumns=True
        )
        hot_result = hot_docs.selectExpr("*", f"{word_count_sql} AS n").selectExpr(
            "rest", f"if(n < {window}, text, '')", "n", f"if(n < {window}, 0, n)"
        )
        result = (
            _remove_repeats(hashed_docs, window, num_blocks, num_shards)
            .where("rest IS NOT NULL")
            .union(hot_result)
        )
    else:
        result = _remove_repeats(hashed_docs, window, num_blocks, num_shards)
    output_cols = (
        col("rest")[name].alias(name) if name in passthrough_cols else name
        for name in docs.columns
    )
    return result.select(*output_cols, "n_words", "n_removed")

"""Pack documents into fixed-length sequences using best-fit bin packing and a swap-based local search.

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards of bounded size with similar
length distributions, and each shard is packed with best-fit decreasing. Underfilled sequences then swap zero, one or
two pieces for one piece whenever that increases the sum of their squared loads. This concentrates free capacity in
the least-loaded sequences until they are empty.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from ratehouse.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from ratehouse.llm.memory import with_memory_release
from ratehouse.llm.tokenizer import Encoder
from ratehouse.llm.words import text_chunks, sanitize_text
from ratehouse.operators.frames import aggregate_by
from ratehouse.session import write_scratch_table

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_NO_PIECE = -1


def _tokenize_and_split_batches(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            token_ids, token_counts = encoder.encode(batch["text"][chunk])
            piece_counts = -(-token_counts // capacity)
            doc_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(4 * lengths)),
                pa.py_buffer(token_ids.astype("<u4", copy=False)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )


def tokenize_into_pieces(
    docs_df: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenize each document, including its EOS token, into pieces of `capacity` tokens. The last may be shorter.

    Columns: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32 values. Null or empty text produces only the EOS token. Duplicate rows are preserved.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(
        with_memory_release(_tokenize_and_split_batches, encoder, capacity),
        _PIECE_SCHEMA,
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin id, assigning pieces longest first to the fullest bin with enough capacity."""
    bin_ids = np.empty(len(lengths), np.int64)
    open_bins = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        best_idx = bisect_left(open_bins, (length, 0))
        if best_idx < len(open_bins):
            remaining, bin_id = open_bins.pop(best_idx)
        else:
            remaining = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[piece] = bin_id
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bin_ids


def _swap_candidates(
    pieces: list[int], lengths: list[int]
) -> list[tuple[int, int, int]]:
    """List a bin's swap candidates as (total length, piece, piece), with at most one single and one pair per total."""
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[lengths[piece]].append(piece)
    representatives = [piece for group in by_length.values() for piece in group[:2]]
    pairs = {
        lengths[first] + lengths[second]: (first, second)
        for first, second in combinations(representatives, 2)
    }
    singles = [(length, group[0], _NO_PIECE) for length, group in by_length.items()]
    return singles + [(total, *pair) for total, pair in pairs.items()]


def _run_swap_pass(bin_ids: np.ndarray, lengths: np.ndarray, capacity: int) -> bool:
    """Apply the best swap for each underfilled bin in place, fullest first. Return whether any swap was made."""
    loads = np.bincount(bin_ids, lengths).astype(np.int64)
    length_list = lengths.tolist()
    pieces_by_bin = defaultdict(list)
    for piece in np.flatnonzero(loads[bin_ids] < capacity).tolist():
        pieces_by_bin[int(bin_ids[piece])].append(piece)
    if len(pieces_by_bin) < 2:
        return False
    candidates = np.array(
        [
            (*candidate, bin_id)
            for bin_id, pieces in pieces_by_bin.items()
            for candidate in _swap_candidates(pieces, length_list)
        ]
    )
    totals, first_pieces, second_pieces, candidate_bins = candidates[
        np.argsort(candidates[:, 0], kind="stable")
    ].T.copy()
    swapped = False
    for target_bin in sorted(pieces_by_bin, key=lambda bin_id: -loads[bin_id]):
        if not 0 < loads[target_bin] < capacity:
            continue
        outgoing = np.array(
            [
                (0, _NO_PIECE, _NO_PIECE),
                *_swap_candidates(pieces_by_bin[target_bin], length_list),
            ]
        )
        low, high = (
            np.searchsorted(totals, outgoing[:, 0] + slack, "right")
            for slack in (0, capacity - loads[target_bin])
        )
        out_idx = segment_ids(high - low)
        in_idx = concat_ranges(low, high - low)
        source_bins = candidate_bins[in_idx]
        load_deltas = totals[in_idx] - outgoing[out_idx, 0]
        # A candidate is stale once any of its pieces has moved. Two-for-two swaps are not allowed.
        is_valid_pair = (bin_ids[second_pieces[in_idx]] == source_bins) & (
            outgoing[out_idx, 2] == _NO_PIECE
        )
        is_valid = (
            (source_bins != target_bin)
            & (bin_ids[first_pieces[in_idx]] == source_bins)
            & ((second_pieces[in_idx] == _NO_PIECE) | is_valid_pair)
        )
        gains = (
            is_valid
            * load_deltas
            * (loads[target_bin] + load_deltas - loads[source_bins])
        )
        if gains.max(initial=0) <= 0:
            continue
        best = gains.argmax()
        incoming = (first_pieces[in_idx[best]], second_pieces[in_idx[best]])
        source_bin = int(source_bins[best])
        for moved_pieces, from_bin, to_bin in (
            (incoming, source_bin, target_bin),
            (outgoing[out_idx[best], 1:], target_bin, source_bin),
        ):
            for piece in (int(piece) for piece in moved_pieces if piece != _NO_PIECE):
                pieces_by_bin[from_bin].remove(piece)
                pieces_by_bin[to_bin].append(piece)
                bin_ids[piece] = to_bin
        loads[[target_bin, source_bin]] += load_deltas[best], -load_deltas[best]
        swapped = True
    return swapped


def improve_by_swaps(
    bin_ids: np.ndarray, lengths: np.ndarray, capacity: int, max_stalled_passes: int = 6
) -> np.ndarray:
    """Improve a packing by local search and return bin ids renumbered from 0. The bin count never increases.

    The search stops when the bin count reaches its lower bound, when no swap improves the packing, or after
    `max_stalled_passes` consecutive passes that empty no bin.
    """
    bin_ids, stalled_passes = bin_ids.copy(), 0
    min_bins = max(
        math.ceil(lengths.sum() / capacity), np.count_nonzero(2 * lengths > capacity)
    )
    num_bins = len(np.unique(bin_ids))
    while (
        num_bins > min_bins
        and stalled_passes < max_stalled_passes
        and _run_swap_pass(bin_ids, lengths, capacity)
    ):
        prev_num_bins = num_bins
        num_bins = len(np.unique(bin_ids))
        stalled_passes = stalled_passes + 1 if num_bins == prev_num_bins else 0
    return np.unique(bin_ids, return_inverse=True)[1]


def pack_pieces(
    pieces_df: DataFrame, capacity: int, shard_pieces: int = 32_768
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Sequences hold at most `capacity` tokens, contiguous from offset 0. The search receives only row ids and lengths,
    in shards of about `shard_pieces` rows; sharding wastes about half a sequence per shard. All rows are packed,
    including duplicates, but both columns are null if `length` is null, below 1 or above `capacity`.
    """
    rows_df = pieces_df.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed_df = write_scratch_table(
        rows_df.withColumn("id", monotonically_increasing_id()), "pieces"
    )
    lengths_df = indexed_df.selectExpr("id", "bigint(row.length) AS length").where(
        col("length").between(1, capacity)
    )
    num_shards = max(math.ceil(lengths_df.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        lengths = shard["length"].to_numpy()
        bin_ids = improve_by_swaps(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        order = np.argsort(bin_ids, kind="stable")
        bin_ids = bin_ids[order]
        shard_offsets = lengths_to_offsets(lengths[order])[:-1]
        return pa.table(
            {
                "id": shard["id"].take(order),
                "sequence_id": bin_ids * num_shards + shard["shard"].to_numpy(),
                "offset": shard_offsets
                - shard_offsets[np.searchsorted(bin_ids, bin_ids)],
            }
        )

    sharded_df = lengths_df.withColumn(
        "shard", pmod(xxhash64("id"), lit(num_shards))
    ).repartition(2 * num_shards, "shard")
    assignments_df = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, "id bigint, sequence_id bigint, offset bigint"
    )
    return indexed_df.join(assignments_df, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    assigned_df = packed_df.where("sequence_id IS NOT NULL")
    return aggregate_by(
        assigned_df, ["sequence_id"], pieces_expr, "sum(length) AS length"
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )

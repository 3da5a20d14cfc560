"""Pairwise comparison of nodes within hash buckets, under skew where one bucket may hold a third of all nodes.

A large bucket is split into blocks of bounded weight, and each pair of blocks is a *tile* processed by one task.
Tiles are first prefiltered on compact sketches. Only nodes in a candidate pair are then joined to their full data,
and the task that verifies their links returns one row per node. No pair is skipped or materialised as a row.

An optional first pass compares each node with only the best-connected node in its buckets. Nodes that match the same
leader form a cluster (`clan`) and need no pairwise comparison, so a large group of near duplicates takes linear time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ratehouse.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    segment_ids,
    slices_by_budget,
    concat_ranges,
    segment_sums,
)
from ratehouse.llm.memory import with_memory_release, returning_memory
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.session import write_scratch_table, get_parallelism

_BUCKET_KEYS = ["band", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_TILE_ASSIGNMENT_SCHEMA = "band int, bucket bigint, low bigint, high bigint, block bigint, clan bigint, node bigint"
_PAIR_BATCH_SIZE = 1 << 15


def _find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given edges between `left` and `right`."""
    roots = np.arange(num_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_leader_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per leader (`clan` 0) with the nodes (`clan` 1) that have it as best-connected neighbour."""
    connectivity = aggregate_by(members, ["node"], "sum(size) AS pull")
    leaders = aggregate_by(
        members.join(connectivity, "node"),
        _BUCKET_KEYS,
        "max(struct(pull, node, weight)) AS leader",
    )
    node_leaders = aggregate_by(
        join_group_aggregates(members, leaders, _BUCKET_KEYS),
        ["node", "weight"],
        "max(leader) AS leader",
    )
    follower_expr = "struct(node, weight, 1L AS clan)"
    leader_expr = "struct(leader.node, leader.weight, 0L AS clan)"
    members_expr = f"inline(array({follower_expr}, {leader_expr}))"
    return (
        node_leaders.where("node <> leader.node")
        .selectExpr("0 AS band", "leader.node AS bucket", members_expr)
        .distinct()
    )


@dataclass(frozen=True)
class BucketSearch:
    """Finds links among nodes: rows with a unique `node`, a `sketch`, a `weight` and a number of `copies`.

    A sketch has `bands` bands of `band_bytes` bytes, and nodes that match in a band share a bucket. `screen` takes
    two matrices of sketches and returns a mask of the candidate row pairs. `confirm` takes a table of nodes and
    two arrays of row indices, and returns a mask of the pairs that are linked.
    """

    bands: int
    band_bytes: int
    screen: Callable[[np.ndarray, np.ndarray], np.ndarray]
    confirm: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]
    block_weight: int

    def memberships(self, nodes: DataFrame) -> DataFrame:
        """Return `band`, `bucket`, bucket `size`, `node` and `weight` for each member of a bucket of two or more."""
        rows = nodes.selectExpr(
            "node",
            "weight",
            "sketch",
            f"explode(sequence(0, {self.bands - 1})) AS band",
        )
        band_expr = (
            f"substring(sketch, band * {self.band_bytes} + 1, {self.band_bytes})"
        )
        rows = rows.selectExpr(
            "band", f"xxhash64({band_expr}) AS bucket", "node", "weight"
        )
        return join_group_aggregates(
            rows,
            aggregate_by(rows, _BUCKET_KEYS, "count(*) AS size").where("size > 1"),
            _BUCKET_KEYS,
        )

    def clans(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each `node` that is linked to its leader within `members`, with its cluster id (`clan`)."""
        leader_links = self._compare(_build_leader_buckets(members), nodes).where(
            "node <> root"
        )
        return write_scratch_table(
            aggregate_by(leader_links, ["node"], "min(root) AS clan"), "clans"
        )

    def links(
        self, members: DataFrame, nodes: DataFrame, clusters: DataFrame
    ) -> DataFrame:
        """Return rows of a `node`, a `root` it is connected to, and a partial `links` count to be summed per node.

        Each pair of nodes in a bucket is compared once, unless both are in the same cluster. Each link is weighted
        by the other node's `copies`.
        """
        return self._compare(
            members.join(clusters, "node", "left").withColumn(
                "clan", coalesce("clan", "node")
            ),
            nodes,
        )

    def _compare(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Compare each pair only in the first band where its sketches match, or in any bucket of band 0."""
        num_partitions = get_parallelism(nodes.sparkSession)
        assignments = (
            self._seats(members)
            .join(nodes.select("node", "sketch"), "node")
            .repartition(num_partitions, *_TILE_KEYS)
        )
        tiles = aggregate_by(
            assignments,
            _TILE_KEYS,
            "sort_array(collect_list(struct(block, clan, node, sketch))) AS seats",
        )
        candidates = (
            tiles.mapInArrow(
                with_memory_release(self._screen_tiles), _TILE_ASSIGNMENT_SCHEMA
            )
            .join(nodes, "node")
            .repartition(num_partitions, *_TILE_KEYS)
        )

        def confirm_tile(tile: pa.Table) -> pa.Table:
            with returning_memory():
                return self._confirm_tile(tile)

        return candidates.groupBy(*_TILE_KEYS).applyInArrow(
            confirm_tile, "node bigint, root bigint, links bigint"
        )

    def _seats(self, members: DataFrame) -> DataFrame:
        """Assign members to their block's tiles. The largest cluster's blocks come last and are not paired together."""
        clusters = aggregate_by(
            members, [*_BUCKET_KEYS, "clan"], "sum(weight) AS weight"
        )
        buckets = aggregate_by(
            clusters,
            _BUCKET_KEYS,
            "sum(weight) AS total",
            "max(struct(weight, clan)) AS largest",
        )
        layouts = buckets.where("total > largest.weight").selectExpr(
            *_BUCKET_KEYS,
            f"if(total > {self.block_weight}, largest.clan, NULL) AS apart",
            f"ceil((total - largest.weight) / {self.block_weight}) AS mixed_blocks",
            f"if(total > {self.block_weight}, ceil(largest.weight / {self.block_weight}), 0) AS own_blocks",
        )
        block_expr = "if(clan = apart, mixed_blocks + pmod(xxhash64(node), own_blocks), pmod(xxhash64(node), mixed_blocks))"
        paired_blocks_expr = (
            "sequence(0L, mixed_blocks + if(block < mixed_blocks, own_blocks, 0) - 1)"
        )
        tile_exprs = (
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        return (
            join_group_aggregates(members, layouts, _BUCKET_KEYS)
            .selectExpr("*", f"{block_expr} AS block")
            .repartition(get_parallelism(members.sparkSession), "node")
            .selectExpr("*", f"explode({paired_blocks_expr}) AS partner")
            .selectExpr(*_BUCKET_KEYS, *tile_exprs, "block", "clan", "node")
        )

    def _likely_pairs(
        self, assignments: pa.RecordBatch, tile_sizes: np.ndarray, bands: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of pairs that pass `screen`. Input rows must be ordered by tile, then by block."""
        blocks = assignments["block"].to_numpy()
        clusters = assignments["clan"].to_numpy()
        sketches = flatten_bytes(assignments["sketch"])[0].reshape(
            -1, self.bands * self.band_bytes
        )
        rows = np.arange(len(assignments))
        tile_ids = segment_ids(tile_sizes)
        offsets = lengths_to_offsets(tile_sizes)
        ends = offsets[1:][tile_ids]
        in_low_block = blocks == blocks[offsets[:-1]][tile_ids]
        high_block_sizes = segment_sums(~in_low_block, offsets)[tile_ids]
        pair_counts = np.where(
            high_block_sizes > 0, high_block_sizes * in_low_block, ends - rows - 1
        )
        for chunk in slices_by_budget(pair_counts, _PAIR_BATCH_SIZE):
            left, right = np.repeat(rows[chunk], pair_counts[chunk]), concat_ranges(
                ends[chunk] - pair_counts[chunk], pair_counts[chunk]
            )
            left, right = (
                side[clusters[left] != clusters[right]] for side in (left, right)
            )
            is_candidate = self.screen(
                sketches.take(left, axis=0), sketches.take(right, axis=0)
            )
            left, right = left[is_candidate], right[is_candidate]
            band_matches = (
                (sketches[left] == sketches[right])
                .reshape(-1, self.bands, self.band_bytes)
                .all(axis=2)
            )
            is_first_match = band_matches.argmax(axis=1) >= bands[tile_ids[left]]
            yield left[is_first_match], right[is_first_match]

    def _screen_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            assignments = pa.RecordBatch.from_struct_array(tiles["seats"].flatten())
            sizes = tiles["seats"].value_lengths().to_numpy()
            is_candidate = np.zeros(len(assignments), bool)
            for left, right in self._likely_pairs(
                assignments, sizes, tiles["band"].to_numpy()
            ):
                is_candidate[left] = is_candidate[right] = True
            keys = tiles.select(_TILE_KEYS).take(segment_ids(sizes)[is_candidate])
            assignments = assignments.drop_columns("sketch").filter(is_candidate)
            yield pa.record_batch(
                [*keys.columns, *assignments.columns],
                [*_TILE_KEYS, *assignments.column_names],
            )

    def _confirm_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [(name, "ascending") for name in ("block", "clan", "node")]
        ).combine_chunks()
        pairs = self._likely_pairs(
            tile.to_batches()[0], np.array([len(tile)]), tile["band"].to_numpy()
        )
        left, right = map(np.concatenate, zip(*pairs))
        is_linked = self.confirm(tile, left, right)
        left, right = left[is_linked], right[is_linked]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = nodes[_find_component_roots(len(tile), left, right)]
        return pa.table(
            {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

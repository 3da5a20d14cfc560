"""Detect near-duplicate vectors with iterative quantisation and multi-index hashing.

Iterative quantisation (Gong and Lazebnik, 2011) learns the rotation that minimises the error of quantising centred
vectors to their signs, which gives balanced binary codes. Each band of a code keys one hash table (Norouzi et al.,
2012). Vectors that collide in a table and whose full codes are within a Hamming radius are reranked by exact cosine
similarity, so there are no false positives. Tables hold only codes; full vectors are joined in only for candidates.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from ratehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    slices_by_budget,
    concat_ranges,
)
from ratehouse.llm.buckets import BucketSearch
from ratehouse.llm.samples import hash_sample
from ratehouse.operators.components import find_component_roots
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.session import write_scratch_table

_ROTATION_BITS = 64
_MAX_ROTATIONS = 512
_MAX_AXES = 256
_MAX_CENTRE = 0.5
_NUM_PROBES = 10_000
_VALUES_PER_BATCH = 1 << 19
_VALID_VECTOR_CONDITION = """size(array_compact(vector)) = size(vector) AND (array_min(vector) < 0 OR array_max(vector) > 0)
    AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')"""


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert valid vectors to float64 unit rows, zero-padding or wrapping those whose length is not `dim`."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    row_ids = segment_ids(lengths)
    values /= np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])[
        row_ids
    ]
    flat_indices = row_ids * dim + concat_ranges(0, lengths) % dim
    return _normalize_rows(
        np.bincount(flat_indices, values, len(lengths) * dim).reshape(-1, dim)
    )


def learn_rotation(
    points: np.ndarray, bits: int, rng: np.random.Generator, iterations: int = 20
) -> np.ndarray:
    """Learn a rotation from a random start by alternating between quantising to signs and refitting to those signs."""
    target = initial = rng.normal(size=(points.shape[1], bits))
    for _ in range(iterations + 1):
        left, _, right = np.linalg.svd(target, full_matrices=False)
        rotation = left @ right
        # A small multiple of the initial matrix regularises the directions that the sample does not span.
        target = points.T @ np.sign(points @ rotation) + 1e-3 * initial
    return rotation


@dataclass(frozen=True)
class Quantiser:
    """Encodes centred unit vectors as their signs along `planes`; near duplicates differ in at most `radius` bits."""

    centre: np.ndarray
    planes: np.ndarray
    radius: int

    @classmethod
    def fit(
        cls, sample: pa.ListArray, threshold: float, table_bits: int, miss_rate: float
    ) -> "Quantiser":
        """Learn rotations until the tables miss at most `miss_rate` of probe pairs exactly at the threshold."""
        rng = np.random.default_rng(0)
        dim = max(
            np.bincount(sample.value_lengths().to_numpy(), minlength=1).argmax(), 2
        )
        points = _to_unit_vectors(sample, dim) if len(sample) else np.eye(dim)
        # Clip the centre's norm, since a centre inside a tight cluster would give its members dissimilar codes.
        centre = points.mean(axis=0)
        centre *= _MAX_CENTRE / max(np.linalg.norm(centre), _MAX_CENTRE)
        centred = points - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]

        anchors = points[np.arange(_NUM_PROBES) % len(points)]
        orthogonal = rng.normal(size=anchors.shape)
        orthogonal = _normalize_rows(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        anchors, neighbours = (
            anchors - centre,
            threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal - centre,
        )

        planes = []
        bit_flips = np.zeros((_NUM_PROBES, 0), bool)
        missed = np.ones(_NUM_PROBES, bool)
        distances, num_tables = np.zeros(_NUM_PROBES), 0
        while missed.mean() > miss_rate:
            while bit_flips.shape[1] < table_bits:
                if len(planes) == _MAX_ROTATIONS:
                    raise ValueError(
                        "The threshold is too low for tables of this many bits."
                    )
                planes.append(
                    axes @ learn_rotation(centred @ axes, _ROTATION_BITS, rng)
                )
                bit_flips = np.hstack(
                    [
                        bit_flips,
                        (anchors @ planes[-1] > 0) != (neighbours @ planes[-1] > 0),
                    ]
                )
            band_distances = bit_flips[:, :table_bits].sum(axis=1)
            bit_flips = bit_flips[:, table_bits:]
            missed = missed & (band_distances > 0)
            distances = distances + band_distances
            num_tables = num_tables + 1
        return cls(
            centre,
            np.hstack(planes)[:, : num_tables * table_bits],
            int(distances.max() + 2 * distances.std()),
        )

    def encode(self, vectors: pa.ListArray) -> pa.Array:
        costs = vectors.value_lengths().to_numpy() + sum(self.planes.shape)
        batches = (
            _to_unit_vectors(vectors[chunk], len(self.centre))
            for chunk in slices_by_budget(costs, _VALUES_PER_BATCH)
        )
        return to_binary_array(
            np.vstack(
                [
                    np.packbits((batch - self.centre) @ self.planes > 0, axis=1)
                    for batch in batches
                ]
            )
        )


def _within_hamming_radius(
    radius: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int32) <= radius


def _meets_cosine_threshold(
    threshold: float, tile: pa.Table, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    vectors = tile["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    unit_vectors = _to_unit_vectors(vectors, lengths.max())
    return ((unit_vectors @ unit_vectors.T)[one, other] >= threshold) & (
        lengths[one] == lengths[other]
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    table_bits: int = 16,
    miss_rate: float = 0.002,
    sample_size: int = 4096,
    block_size: int = 1024,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) with cosine similarity of at least `threshold`; return one row per input row.

    Columns: `vec_id`, `n_links` (the number of directly linked rows), `component_id` (the smallest id in its connected
    component) and `kept` (whether the two ids are equal). A vector that is null, empty or zero, or has a null or
    non-finite element, is never linked, and neither are vectors of different lengths. Duplicate rows link to each
    other. `component_id` is null only if no member has an id.

    Codes are learned from at most `sample_size` vectors. About `miss_rate` of the pairs exactly at the threshold are
    missed, and far fewer of the more similar pairs. `table_bits`, a multiple of 8, trades the number of tables against
    unrelated vectors per bucket; keep it within about 8 of log2 of the row count. A task compares at most about
    2 * `block_size` vectors.
    """
    if table_bits % 8:
        raise ValueError("table_bits must be a multiple of 8.")
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    )
    valid_df = vectors_df.where(_VALID_VECTOR_CONDITION)
    invalid_df = vectors_df.where(f"({_VALID_VECTOR_CONDITION}) IS NOT TRUE")
    distinct_df = aggregate_by(
        valid_df, ["vector"], "count(*) AS copies", "min(vec_id) AS first_id"
    )
    distinct_df = write_scratch_table(
        distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    sample = (
        hash_sample(distinct_df.select("vector"), "vector", sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    quantiser = Quantiser.fit(sample, threshold, table_bits, miss_rate)

    @arrow_udf("binary")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return quantiser.encode(vectors)

    nodes = write_scratch_table(
        distinct_df.withColumns({"sketch": encode_vectors("vector"), "weight": lit(1)}),
        "codes",
    )
    screen = partial(_within_hamming_radius, quantiser.radius)
    confirm = partial(_meets_cosine_threshold, threshold)
    search = BucketSearch(
        quantiser.planes.shape[1] // table_bits,
        table_bits // 8,
        screen,
        confirm,
        block_size,
    )
    members = write_scratch_table(search.memberships(nodes), "buckets")
    # Vectors within half the threshold angle of one leader all link to each other, so count them without comparing.
    strict_search = replace(
        search,
        confirm=partial(
            _meets_cosine_threshold, math.cos(math.acos(threshold) / 2) + 1e-9
        ),
    )
    clusters = strict_search.clans(members.where(col("size") > block_size // 8), nodes)
    links = write_scratch_table(search.links(members, nodes, clusters), "links")

    components = nodes.join(clusters, "node", "left").withColumn(
        "clan", coalesce("clan", "node")
    )
    components = (
        join_group_aggregates(
            components,
            aggregate_by(components, ["clan"], "sum(copies) AS clan_size"),
            ["clan"],
        )
        .join(aggregate_by(links, ["node"], "sum(links) AS links"), "node", "left")
        .join(
            find_component_roots(links.drop("links").union(clusters), "node", "root"),
            "node",
            "left",
        )
        .selectExpr(
            "node",
            "first_id",
            "clan_size - 1 + nvl(links, 0) AS n_links",
            "nvl(root, node) AS root",
        )
    )
    components = write_scratch_table(components, "components")
    components = join_group_aggregates(
        components,
        aggregate_by(components, ["root"], "min(first_id) AS component_id"),
        ["root"],
    )
    return (
        valid_df.join(
            distinct_df.select("node", "vector").join(components, "node"), "vector"
        )
        .select("vec_id", "n_links", "component_id")
        .union(invalid_df.selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", expr("vec_id <=> component_id"))
    )

"""Find highly correlated vectors with locality-sensitive hashing (LSH) instead of an all-pairs comparison.

Each vector's signature is computed once from random hyperplanes (Charikar, STOC 2002). Signature bands assign the
vectors to buckets, so that two correlated vectors share a bucket with high probability. Only signatures are shuffled
per band and compared within a bucket; the vectors are then joined back for the candidate pairs only.
Large buckets are split into tiles that are compared in separate tasks, so bucket size is never capped.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from ratehouse.operators.frames import evaluate_once, aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.session import write_scratch_table

TILE_ROWS = 2000
_PREFILTER_STDDEVS = 5


def _standardise(vectors: pa.Array) -> np.ndarray:
    """Centre each vector and scale it to unit length, so that dot products equal correlations."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _make_signature_udf(num_bands: int, band_bits: int):
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        matrix = _standardise(vectors)
        hyperplanes = np.random.default_rng(0).standard_normal(
            (num_bands, matrix.shape[1], band_bits)
        )
        bucket_ids = np.stack(
            [
                (matrix @ band_planes > 0) @ (1 << np.arange(band_bits))
                for band_planes in hyperplanes
            ],
            axis=1,
        )
        return pa.array(
            [
                row.tobytes()
                for row in bucket_ids.astype(np.min_scalar_type(2**band_bits - 1))
            ],
            pa.binary(),
        )

    return arrow_udf(compute_signatures, "binary")


def _compute_correlations(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array(
        np.minimum((_standardise(one) * _standardise(other)).sum(axis=1), 1.0)
    )


def _likely_pairs(tiles: pa.Table, band_bits: int, max_distance: float) -> pa.Table:
    """Return candidate pairs by Hamming distance, across two tiles or within one, skipping earlier-band collisions."""
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), np.min_scalar_type(2**band_bits - 1)
    )
    current_band, low_tile, high_tile = (
        tiles[name][0].as_py() for name in ("band", "low_tile", "high_tile")
    )
    left, right = (
        np.flatnonzero(tiles["tile"].to_numpy() == tile)
        for tile in (low_tile, high_tile)
    )

    distances = np.zeros((len(left), len(right)), np.int32)
    is_first_collision = np.ones((len(left), len(right)), bool)
    for band, bucket_ids in enumerate(signatures.reshape(len(tiles), -1).T):
        band_distances = np.bitwise_count(bucket_ids[left, None] ^ bucket_ids[right])
        distances += band_distances
        if band < current_band:
            is_first_collision &= band_distances > 0
    is_candidate = is_first_collision & (distances <= max_distance)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low_tile == high_tile else is_candidate
    )
    return pa.table(
        {
            "one": tiles["name"].take(left[rows]),
            "other": tiles["name"].take(right[columns]),
        }
    )


def find_correlated_pairs(
    vectors: DataFrame,
    name: str,
    vector: str,
    threshold: float,
    miss_rate: float = 0.001,
    band_bits: int = 12,
) -> DataFrame:
    """Return the pairs (`name_a` < `name_b`) whose Pearson `correlation` is at least `threshold`.

    Names must be unique strings and vectors must have equal length. Reported correlations are exact. `miss_rate` is
    the false negative rate at the threshold; more correlated pairs are missed far less often, and whether a pair is
    found does not depend on the other rows. Higher `band_bits` gives smaller buckets but more bands; 12 suits a
    million vectors.
    """
    flip_prob = math.acos(threshold) / math.pi
    num_bands = (
        math.ceil(math.log(miss_rate) / math.log1p(-((1 - flip_prob) ** band_bits)))
        if flip_prob
        else 1
    )
    max_distance = num_bands * band_bits * flip_prob + _PREFILTER_STDDEVS * math.sqrt(
        num_bands * band_bits * flip_prob * (1 - flip_prob)
    )

    non_constant = (
        vectors.where(f"array_min({vector}) < array_max({vector})")
        .select(name, vector)
        .toDF("name", "vector")
    )
    hashed_vectors = write_scratch_table(
        non_constant.withColumn(
            "signature", _make_signature_udf(num_bands, band_bits)("vector")
        ),
        "signatures",
    )
    band_bytes = np.min_scalar_type(2**band_bits - 1).itemsize
    bucket_key = ["band", "bucket"]
    bucketed = hashed_vectors.selectExpr(
        "name", "signature", f"explode(sequence(0, {num_bands - 1})) AS band"
    )
    bucketed = bucketed.withColumn(
        "bucket", expr(f"substring(signature, band * {band_bytes} + 1, {band_bytes})")
    )
    bucket_sizes = aggregate_by(
        bucketed,
        bucket_key,
        "count(*) AS size",
        f"int(ceil(count(*) / {TILE_ROWS})) AS tiles",
    )
    tile_pairs = (
        join_group_aggregates(
            bucketed, bucket_sizes.where("size > 1").drop("size"), bucket_key
        )
        .selectExpr(
            "*",
            "int(pmod(xxhash64(name), tiles)) AS tile",
            "explode(sequence(0, tiles - 1)) AS facing",
        )
        .selectExpr(
            "*",
            "least(tile, facing) AS low_tile",
            "greatest(tile, facing) AS high_tile",
        )
        .groupBy(*bucket_key, "low_tile", "high_tile")
    )

    def compare_tiles(tiles: pa.Table) -> pa.Table:
        return _likely_pairs(tiles, band_bits, max_distance)

    pairs = tile_pairs.applyInArrow(compare_tiles, "one string, other string")
    for side in ("one", "other"):
        pairs = pairs.join(
            hashed_vectors.selectExpr(f"name AS {side}", f"vector AS {side}_vector"),
            side,
        )
    pairs = evaluate_once(
        pairs,
        "correlation",
        arrow_udf(_compute_correlations, "double")("one_vector", "other_vector"),
    )
    correlated_pairs = pairs.where(col("correlation") >= threshold)
    return correlated_pairs.selectExpr(
        "least(one, other) AS name_a", "greatest(one, other) AS name_b", "correlation"
    )

"""Currency co-movement: pairwise correlations and market-wide factors."""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.similarity import find_correlated_pairs
from ratehouse.views.returns import MIN_MOVES, build_return_vectors

_FACTOR_SCHEMA = pa.schema(
    {
        "factor_no": pa.int32(),
        "rate_date": pa.date32(),
        "explained_share": pa.float64(),
        "loading": pa.float64(),
    }
)


def find_comoving_pairs(
    rates: DataFrame,
    start_date: date,
    end_date: date,
    threshold: float = 0.9,
    min_moves: int = MIN_MOVES,
) -> DataFrame:
    """Find currency pairs whose daily returns over the period have a correlation of at least `threshold`."""
    vectors = build_return_vectors(rates, start_date, end_date, min_moves)
    return find_correlated_pairs(vectors, "char_code", "returns", threshold).toDF(
        "code_a", "code_b", "correlation"
    )


def _partial_gram_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the days-by-days Gram matrix of one partition's L2-normalised vectors, with one row per cell."""
    gram = None
    for batch in batches:
        matrix = batch["returns"].flatten().to_numpy().reshape(batch.num_rows, -1)
        normalised = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        gram = (
            normalised.T @ normalised
            if gram is None
            else gram + normalised.T @ normalised
        )
    if gram is not None:
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})


def compute_market_factors(
    rates: DataFrame,
    start_date: date,
    end_date: date,
    num_factors: int = 3,
    min_moves: int = MIN_MOVES,
) -> DataFrame:
    """Compute the leading right singular vectors of the matrix of L2-normalised currency return vectors.

    Spark sums the Gram matrix, whose size depends only on the number of days; its eigenvectors are the
    factors. Each factor's sign is chosen so that its largest-magnitude loading is positive.
    """
    num_days = (end_date - start_date).days + 1
    vectors = build_return_vectors(rates, start_date, end_date, min_moves).select(
        "returns"
    )
    partial_sums = vectors.mapInArrow(
        _partial_gram_matrix, "cell bigint, product double"
    )
    cells = aggregate_by(partial_sums, ["cell"], "sum(product) AS product").toArrow()
    gram = np.zeros((num_days, num_days))
    gram.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy()

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    rows = []
    for factor_no in range(
        1, min(num_factors, np.linalg.matrix_rank(gram, hermitian=True)) + 1
    ):
        factor = eigenvectors[:, -factor_no] * np.sign(
            max(eigenvectors[:, -factor_no], key=abs)
        )
        explained_share = eigenvalues[-factor_no] / np.trace(gram)
        rows += [
            (factor_no, start_date + timedelta(day), explained_share, loading)
            for day, loading in enumerate(factor)
        ]
    table = pa.Table.from_pylist(
        [dict(zip(_FACTOR_SCHEMA.names, row)) for row in rows], _FACTOR_SCHEMA
    )
    return rates.sparkSession.createDataFrame(table)

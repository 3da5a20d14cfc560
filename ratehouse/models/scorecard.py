"""Scorecards: logistic regression on binned features.

Rows that fall into the same bins are interchangeable, so one aggregation reduces any amount of training data
to a table of counts, bounded by the number of bin combinations. Spark ML then fits those counts. They are
integers, so training is deterministic regardless of how the data is partitioned.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ratehouse.operators.frames import aggregate_by

# Maps each feature column to its ascending bin edges (inclusive lower bounds). Nulls get a separate bin.
BinEdges = Mapping[str, Sequence[float]]

# L2 regularisation strength, which shrinks the coefficients of rare bins towards zero.
_RIDGE_PENALTY = 2.0


def _bin_index_sql(feature: str, edges: Sequence[float]) -> str:
    when_clauses = " ".join(
        f"WHEN {feature} < {float(edge)}D THEN {index}"
        for index, edge in enumerate(edges, 1)
    )
    return (
        f"CASE WHEN {feature} IS NULL THEN 0 {when_clauses} ELSE {len(edges) + 1} END"
    )


@dataclass(frozen=True)
class Scorecard:
    """An intercept (`base`) and the `points` that each bin of each feature adds to the log odds."""

    bands: BinEdges
    base: float
    points: Mapping[str, Sequence[float]]

    def risk(self) -> Column:
        """Return the predicted probability as a native Spark expression over the feature columns."""
        terms = [
            f"array({', '.join(f'{weight}D' for weight in self.points[feature])})[{_bin_index_sql(feature, edges)}]"
            for feature, edges in self.bands.items()
        ]
        return expr(f"1 / (1 + exp(-({self.base}D + {' + '.join(terms)})))")


@dataclass(frozen=True)
class EvaluationMetrics:
    """Ranking metrics on labelled examples. `area_under_roc` is None unless both classes are present."""

    examples: int
    positives: int
    area_under_roc: float | None


def _aggregate_by_bins(examples: DataFrame, bins: BinEdges, label_col: str) -> pa.Table:
    """Count the `examples` and `positives` for each observed bin combination, in a deterministic order."""
    bin_exprs = (
        f"{_bin_index_sql(feature, edges)} AS {feature}"
        for feature, edges in bins.items()
    )
    binned = examples.selectExpr(label_col, *bin_exprs)
    counts = aggregate_by(
        binned,
        list(bins),
        "count(*) AS examples",
        f"count_if({label_col}) AS positives",
    )
    return counts.toArrow().sort_by([(feature, "ascending") for feature in bins])


def fit_scorecard(examples: DataFrame, bins: BinEdges, label_col: str) -> Scorecard:
    """Fit a scorecard with a light ridge penalty. Fall back to a smoothed base rate unless both classes are present."""
    counts = _aggregate_by_bins(examples, bins, label_col)
    positives = sum(counts["positives"].to_pylist())
    negatives = sum(counts["examples"].to_pylist()) - positives
    sizes = [len(edges) + 2 for edges in bins.values()]
    intercept, weights = math.log((positives + 1) / (negatives + 1)), [0.0] * sum(sizes)

    if positives and negatives:
        one_hot = ", ".join(
            f"double({name} = {index})"
            for name, size in zip(bins, sizes)
            for index in range(size)
        )
        columns = {
            "features": array_to_vector(expr(f"array({one_hot})")),
            "label": expr("positives / examples"),
        }
        penalty = _RIDGE_PENALTY * (1 / positives + 1 / negatives)
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="examples", regParam=penalty, tol=1e-3
        )
        model = estimator.fit(
            examples.sparkSession.createDataFrame(counts)
            .coalesce(1)
            .withColumns(columns)
        )
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    points = {
        name: weights[end - size : end]
        for name, size, end in zip(bins, sizes, accumulate(sizes))
    }
    return Scorecard(bins, intercept, points)


def evaluate_scorecard(scored: DataFrame, label_col: str) -> EvaluationMetrics:
    """Compute the exact ROC AUC of `risk`, counting ties as half. Binning bounds the number of distinct scores."""
    counts = aggregate_by(
        scored,
        ["risk"],
        f"count_if({label_col}) AS hits",
        f"count_if(NOT {label_col}) AS misses",
    )
    sorted_counts = counts.toArrow().sort_by("risk")
    positives, negatives = (
        sorted_counts[name].to_numpy().astype(float) for name in ("hits", "misses")
    )
    num_pairs = positives.sum() * negatives.sum()
    auc = (
        float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs)
        if num_pairs
        else None
    )
    return EvaluationMetrics(
        int(positives.sum() + negatives.sum()), int(positives.sum()), auc
    )

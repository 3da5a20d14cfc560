"""K-means clustering of currencies by return behaviour, such as pegged, stable or volatile."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from ratehouse.models.store import load_model, save_model
from ratehouse.operators.frames import aggregate_by
from ratehouse.session import checkpoint, checkpoint_and_count
from ratehouse.views.returns import MIN_RETURNS, EPSILON, log_returns
from ratehouse.warehouse import Warehouse

BEHAVIOUR_MODEL = "behaviour_groups"

# Each feature is the share of returns that satisfy its condition.
_SHARE_CONDITIONS = {
    "flat_share": f"abs(log_return) < {EPSILON}",
    "active_share": "abs(log_return) >= 0.005",
    "jump_share": "abs(log_return) >= 0.05",
}
_SEEDS = range(10)


def compute_behaviour_features(
    rates: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute the shares of flat, active and jump returns for each currency with at least `min_returns` returns."""
    share_exprs = (
        f"avg(int({condition})) AS {name}"
        for name, condition in _SHARE_CONDITIONS.items()
    )
    features = aggregate_by(
        log_returns(rates), ["char_code"], *share_exprs, "count(log_return) AS returns"
    )
    return features.where(f"returns >= {min_returns}").drop("returns")


def _assign_nearest_centroid(
    features: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    squared_distances = (
        " + ".join(
            f"pow({name} - {coord}D, 2)"
            for name, coord in zip(_SHARE_CONDITIONS, centroid)
        )
        for centroid in centroids
    )
    distances = f"cast(array({', '.join(squared_distances)}) AS array<double>)"
    return features.selectExpr(
        "*",
        f"int(array_position({distances}, array_min({distances}))) - 1 AS cluster_id",
    )


def _fit_centroids(features: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by currency count; retry with a new seed if a cluster is empty."""
    points, num_points = checkpoint_and_count(
        aggregate_by(features, list(_SHARE_CONDITIONS), "count(*) AS codes")
    )
    if num_points <= num_clusters:
        return sorted(list(point) for point in points.drop("codes").collect())
    weighted_points = points.select(
        array_to_vector(array(*_SHARE_CONDITIONS)).alias("features"), "codes"
    )
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, weightCol="codes", seed=seed, maxIter=200, tol=1e-6
        ).fit(weighted_points)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        if (
            _assign_nearest_centroid(points, centroids)
            .select("cluster_id")
            .distinct()
            .count()
            == num_clusters
        ):
            return centroids
    raise RuntimeError(f"No start gave {num_clusters} groups that all have members.")


def cluster_currencies(
    warehouse: Warehouse, rates: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Fit and save the centroids, and return each currency's features with its `cluster_id`."""
    features = checkpoint(compute_behaviour_features(rates))
    centroids = _fit_centroids(features, num_clusters)
    save_model(
        warehouse,
        BEHAVIOUR_MODEL,
        {"shares": list(_SHARE_CONDITIONS), "centres": centroids},
    )
    return _assign_nearest_centroid(features, centroids)


def assign_clusters(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Assign each currency in `rates` to the nearest centroid of the saved model."""
    return _assign_nearest_centroid(
        compute_behaviour_features(rates),
        load_model(warehouse, BEHAVIOUR_MODEL)["centres"],
    )

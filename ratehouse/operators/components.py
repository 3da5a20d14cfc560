"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
logarithmically with component size, and no step collects all of a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.session import checkpoint_and_count


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` of an undirected graph to its `root`, the smallest node in its connected component.

    Root nodes have no row of their own in the result.
    """
    oriented_edges = edges.where(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    oriented_edges, num_changed = checkpoint_and_count(oriented_edges)
    while num_changed:
        oriented_edges, num_changed = checkpoint_and_count(
            _small_star(_large_star(oriented_edges)), "moved"
        )
    return oriented_edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour, if that is smaller."""
    min_neighbours = aggregate_by(
        edges, [col("node").alias("root")], "min(root) AS lowest"
    )
    return join_group_aggregates(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "nvl(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_by(edges, ["node"], "min(root) AS lowest")
    new_edges = join_group_aggregates(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root <> lowest AS moved",
    )
    return aggregate_by(new_edges, ["node", "root"], "bool_or(moved) AS moved")

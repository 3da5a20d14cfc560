"""Small helpers for building DataFrame query plans."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def aggregate_by(
    df: DataFrame, keys: Sequence[str | Column], *aggregates: str
) -> DataFrame:
    """Group by `keys` and compute SQL aggregate expressions, such as "count(*) AS n"."""
    return df.groupBy(*keys).agg(*map(expr, aggregates))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down, so a parser can end up
    running many times per row. It never pushes a filter through the generator that produces its column.
    """
    return df.withColumn(name, explode(array(expression)))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before parsing. Scans with enough partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )

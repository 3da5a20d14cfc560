"""Skew-tolerant joins between rows and their group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratehouse.functions.sql import struct_of


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `aggregates`, which has one row per key, to a DataFrame whose join keys may be heavily skewed.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle, and
    an aggregate that is already partitioned by the key does not. Packing the join key into a struct forces an
    extra shuffle of the aggregate, so a hot key can be split across many tasks.
    """
    packed_key = f"{struct_of(keys)} AS packed_key"
    lookup = aggregates.selectExpr(
        packed_key, *(name for name in aggregates.columns if name not in keys)
    )
    return (
        df.selectExpr("*", packed_key)
        .join(lookup, "packed_key", how)
        .drop("packed_key")
    )

"""Key-based merge operators: deduplication, upsert, anti join and snapshot diff."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratehouse.functions.sql import struct_of
from ratehouse.operators.frames import aggregate_by

MERGE_ACTION = "merge_action"
MERGE_ACTIONS = ("inserted", "updated", "kept")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    min_cols: Sequence[str] = (),
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *min_cols)
    ]
    selected_row = f"{agg_func}({struct_of([*order_by, *other_cols])}) AS winner"
    deduplicated = aggregate_by(
        df, keys, selected_row, *(f"min({name}) AS {name}" for name in min_cols)
    )
    return deduplicated.selectExpr(*keys, *min_cols, "winner.*")


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key, ordered by `order_by` with nulls first; the remaining columns break ties.

    Columns in `min_cols` take their per-key minimum instead. Partial aggregation leaves one row per key and task
    before the shuffle, regardless of skew.
    """
    return _deduplicate_by_key(df, keys, order_by, "max", min_cols)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`; the counterpart of `last_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, "min")


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    on_match: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert new keys, update matched ones and keep the rest. Keys must be unique on both sides.

    With `version_cols`, a matched row is updated only if the incoming version is at least the stored version.
    `on_match` maps columns to custom SQL expressions over `stored.*` and `incoming.*`, applied to matched keys.
    The added `merge_action` column is 'inserted', 'updated' or 'kept'.
    """
    use_incoming = "incoming.present"
    if version_cols:
        new, old = (
            struct_of(f"{side}.{name}" for name in version_cols)
            for side in ("incoming", "stored")
        )
        use_incoming += f" AND (stored.present IS NULL OR {new} >= {old})"

    def merge_sql(name: str) -> str:
        value = f"if({use_incoming}, incoming.{name}, stored.{name})"
        if on_match and name in on_match:
            value = (
                f"if(stored.present AND incoming.present, {on_match[name]}, {value})"
            )
        return name if name in keys else f"{value} AS {name}"

    action = f"CASE WHEN stored.present IS NULL THEN 'inserted' WHEN {use_incoming} THEN 'updated' ELSE 'kept' END"
    left = stored.selectExpr("*", "true AS present").alias("stored")
    right = incoming.selectExpr("*", "true AS present").alias("incoming")
    return left.join(right, list(keys), "full").selectExpr(
        *map(merge_sql, stored.columns), f"{action} AS {MERGE_ACTION}"
    )


def anti_join(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `stored`, using null-safe equality. `stored` may have duplicate keys."""
    stored_keys = stored.selectExpr(
        *(f"{name} AS known_{name}" for name in keys)
    ).distinct()
    return df.join(
        stored_keys,
        expr(" AND ".join(f"{name} <=> known_{name}" for name in keys)),
        "left_anti",
    )


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key that differs between snapshots, with `op` (c, u or d), `before_*` and `after_*`."""
    row_image = struct_of(compare_cols)
    old = before.selectExpr(*keys, f"{row_image} AS before")
    new = after.selectExpr(*keys, f"{row_image} AS after")
    return (
        old.join(new, list(keys), "full")
        .where("NOT before <=> after")
        .selectExpr(
            *keys,
            "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in ("before", "after")
                for name in compare_cols
            ),
        )
    )

"""Window functions over ordered series, for skewed keys whose series may be too long for a single task.

A long series is split into segments. Each segment is windowed independently, then combined with values computed
from one summary row per segment. The results match those of a regular window function.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from ratehouse.functions.sql import all_not_null, struct_of
from ratehouse.operators.frames import union_by_name, aggregate_by
from ratehouse.session import checkpoint_and_count, get_parallelism

MIN_SEGMENT_ROWS = 10_000
_SEGMENTS_PER_TASK = 4
_MAX_SEGMENTS = 10_000
_SAMPLES_PER_SEGMENT = 20
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function that can be computed segment by segment.

    `function` is applied over `frame` twice: to `value` within a segment, giving {inside}, and to the per-segment
    `summary` aggregate across a key's segments, giving {outside}. `combined` merges the two results.
    """

    function: str
    value: str
    summary: str
    frame: str = ""
    combined: str = "nvl({inside}, {outside})"


def lag_struct(*columns: str) -> SegmentedWindowFunction:
    """Return a struct of the given columns from the previous row, or null on the first row."""
    return SegmentedWindowFunction(
        "lag", struct_of(columns), summary="max_by({value}, {order})"
    )


def lead_struct(*columns: str) -> SegmentedWindowFunction:
    """Return a struct of the given columns from the next row, or null on the last row."""
    return SegmentedWindowFunction(
        "lead", struct_of(columns), summary="min_by({value}, {order})"
    )


def preceding_max(value: str) -> SegmentedWindowFunction:
    """Return the maximum value over all preceding rows, or null on the first row."""
    return SegmentedWindowFunction(
        "max",
        value,
        summary="max({value})",
        frame=_PRECEDING_ROWS_FRAME,
        combined="greatest({inside}, {outside})",
    )


def running_count(condition: str = "true") -> SegmentedWindowFunction:
    """Count the rows that match the condition, up to and including the current row."""
    indicator = f"if({condition}, 1L, 0L)"
    total = indicator + " + nvl({inside}, 0) + nvl({outside}, 0)"
    return SegmentedWindowFunction(
        "sum",
        indicator,
        summary="sum({value})",
        frame=_PRECEDING_ROWS_FRAME,
        combined=total,
    )


def series_length() -> SegmentedWindowFunction:
    """Count the rows in the whole series."""
    return SegmentedWindowFunction(
        "sum",
        "1L",
        summary="sum({value})",
        frame=_ALL_ROWS_FRAME,
        combined="nvl({outside}, {inside})",
    )


def series_max(value: str) -> SegmentedWindowFunction:
    """Return the maximum value in the whole series."""
    return SegmentedWindowFunction(
        "max",
        value,
        summary="max({value})",
        frame=_ALL_ROWS_FRAME,
        combined="nvl({outside}, {inside})",
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `key` and sorted by `order`. These columns must be non-null and jointly unique.

    Construct directly when the series are known to be short (e.g. one row per day); otherwise use
    `Series.unbounded`. Only `look_at_distinct` accepts duplicates on key and order, which share a segment.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    is_split: bool = False

    @classmethod
    def unbounded(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Checkpoint the rows, detect long series from a fixed-size sample, and split them into segments."""
        rows, row_count = checkpoint_and_count(rows)
        sort_key = struct_of([f"xxhash64({', '.join(key)}) AS series", *order])
        segment_id = _build_segment_id(rows, sort_key, row_count)
        if segment_id is None:
            return cls(rows, key, order)
        return cls(rows.withColumn("segment", segment_id), key, order, is_split=True)

    def where(self, condition: str) -> "Series":
        """Return the series filtered by the condition."""
        return replace(self, rows=self.rows.where(condition))

    def look(self, **window_funcs: SegmentedWindowFunction) -> "Series":
        """Add one column per window function, named after its keyword."""
        rows = self.rows
        partition_cols = [*self.key, "segment"] if self.is_split else self.key
        if self.is_split:
            # Safe to broadcast: one row per segment, and more data increases segment size, not segment count.
            rows = rows.join(
                broadcast(self._across_segments(window_funcs)), partition_cols, "left"
            )

        def build_column_sql(name: str, func: SegmentedWindowFunction) -> str:
            within_segment = _build_window_sql(
                func, func.value, partition_cols, self.order
            )
            across_segments = f"outside_{name}" if self.is_split else "NULL"
            return f"{func.combined.format(inside=within_segment, outside=across_segments)} AS {name}"

        return replace(
            self,
            rows=rows.selectExpr(
                *self.rows.columns,
                *(build_column_sql(*item) for item in window_funcs.items()),
            ),
        )

    def look_at_distinct(
        self,
        deduplicate: Callable[[DataFrame], DataFrame],
        **window_funcs: SegmentedWindowFunction,
    ) -> DataFrame:
        """Deduplicate the rows, then apply `look`. `deduplicate` must keep one whole row per key and order.

        Short series are shuffled once, by key, for both steps. Long series are deduplicated before repartitioning,
        so that partial aggregation reduces a heavily duplicated row before it can overload a task.
        """
        short_series = (
            self.rows.where("segment IS NULL") if self.is_split else self.rows
        )
        parts = [
            Series(
                deduplicate(short_series.repartition(*self.key)), self.key, self.order
            )
        ]
        if self.is_split:
            partition_cols = [*self.key, "segment"]
            long_series = deduplicate(self.rows.where(all_not_null(partition_cols)))
            # Fix the partition count: these rows compress so well that size-based coalescing would merge the segments.
            parts.append(
                replace(
                    self,
                    rows=long_series.repartition(
                        get_parallelism(long_series.sparkSession), *partition_cols
                    ),
                )
            )
        return union_by_name(part.look(**window_funcs).rows for part in parts)

    def _across_segments(
        self, window_funcs: dict[str, SegmentedWindowFunction]
    ) -> DataFrame:
        order = struct_of(self.order)
        summaries = aggregate_by(
            self.rows.where("segment IS NOT NULL"),
            [*self.key, "segment"],
            *(
                f"{func.summary.format(value=func.value, order=order)} AS {name}"
                for name, func in window_funcs.items()
            ),
        )
        cross_segment_exprs = (
            f"{_build_window_sql(func, name, self.key, ['segment'])} AS outside_{name}"
            for name, func in window_funcs.items()
        )
        return summaries.selectExpr(*self.key, "segment", *cross_segment_exprs)


def _build_window_sql(
    func: SegmentedWindowFunction,
    value: str,
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> str:
    return f"{func.function}({value}) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)} {func.frame})"


def _build_segment_id(rows: DataFrame, sort_key: str, row_count: int) -> Column | None:
    """Return a segment ID that increases within each long series and is null for short ones, or None if none is long."""
    num_segments = min(
        get_parallelism(rows.sparkSession) * _SEGMENTS_PER_TASK, _MAX_SEGMENTS
    )
    rows_per_segment = max(row_count // num_segments, MIN_SEGMENT_ROWS)
    if row_count < 2 * rows_per_segment:
        return None

    stride = min(_SAMPLES_PER_SEGMENT, rows_per_segment)
    sampled_keys = rows.sample(stride / rows_per_segment, seed=0).selectExpr(
        f"{sort_key} AS point"
    )
    sample = sorted(
        sampled_keys.selectExpr("point.*", "to_json(point) AS as_json").collect()
    )
    long_series = {
        series_hash
        for series_hash, count in Counter(row.series for row in sample).items()
        if count >= 2 * stride
    }
    boundaries = [row.as_json for row in sample if row.series in long_series][
        stride::stride
    ]
    if not boundaries:
        return None

    boundary_array = from_json(
        lit(f"[{','.join(boundaries)}]"),
        ArrayType(sampled_keys.schema["point"].dataType),
    )
    is_long = expr(
        f"{sort_key}.series IN ({', '.join(f'{series_hash}L' for series_hash in long_series)})"
    )
    # The search never returns null. The coalesce tells Spark so, letting null checks on the segment ID skip the search.
    return when(
        is_long,
        coalesce(
            _bisect_right(expr(sort_key), boundary_array, len(boundaries)), lit(0)
        ),
    )


def _bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements of a sorted array that are at most `value`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(length.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def find_consecutive_runs(
    series: Series, state_cols: Sequence[str], ahead: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each run of consecutive rows with null-safe equal `state_cols` (gaps and islands).

    Adds `run_no` (1-based within the key), `run_length`, `run_end` (a struct of the order columns of the
    run's last row) and `next_run` (a struct with the `ahead` columns of the next run's first row, or null).
    """
    run_starts = (
        series.look(
            state_before=lag_struct(*state_cols),
            order_before=lag_struct(*series.order),
            place=running_count(),
            last_place=series_length(),
            last_order=series_max(struct_of(series.order)),
        )
        .where(f"NOT state_before <=> {struct_of(state_cols)}")
        .look(
            run_no=running_count(),
            next_run=lead_struct("place", "order_before", *ahead),
        )
    )
    return run_starts.rows.selectExpr(
        *series.rows.columns,
        "run_no",
        "nvl(next_run.place, last_place + 1) - place AS run_length",
        "nvl(next_run.order_before, last_order) AS run_end",
        "next_run",
    )

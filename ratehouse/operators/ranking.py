"""Dense ranking by descending score, for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ratehouse.operators.series import Series, lag_struct, running_count


def top_n_per_period(
    df: DataFrame, period_cols: Sequence[str], score_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the rows with the top `n` distinct scores per period, including ties, with their rank in `rank_col`.

    `period_cols` must have low cardinality, such as a month or a day and a direction, because the top scores (at
    most `n` per period) are broadcast and joined back to the rows. Each task sends only its local top scores to the
    ranking, so neither a large period nor a large tie ends up in a single task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(period_cols)} ORDER BY {score_col} DESC)"
    top_scores = (
        df.select(*period_cols, score_col)
        .distinct()
        .selectExpr("*", f"{rank_expr} AS {rank_col}")
        .where(f"{rank_col} <= {n}")
    )
    return df.join(broadcast(top_scores), [*period_cols, score_col])


def add_dense_rank(
    df: DataFrame, group_cols: Sequence[str], score_col: str, id_col: str, rank_col: str
) -> DataFrame:
    """Add the dense rank as `rank_col`. `id_col` is unique within a group and lets large ties be split across tasks."""
    series = Series.unbounded(
        df.selectExpr("*", f"{score_col} * -1BD AS descent"),
        group_cols,
        ["descent", id_col],
    )
    ranked = series.look(above=lag_struct(score_col)).look(
        place=running_count(f"NOT above.{score_col} <=> {score_col}")
    )
    return ranked.rows.selectExpr(*df.columns, f"int(place) AS {rank_col}")

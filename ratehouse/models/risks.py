"""Risk models for a jump in a currency's next rate and for a correction to a newly published rate.

All features are point-in-time (no look-ahead), so a saved model can score rates as they arrive.
"""

import logging
from dataclasses import asdict
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from ratehouse.functions.dates import DAY_MS, epoch_millis
from ratehouse.functions.rates import JUMP_THRESHOLD, rose_by
from ratehouse.models.scorecard import (
    BinEdges,
    EvaluationMetrics,
    Scorecard,
    evaluate_scorecard,
    fit_scorecard,
)
from ratehouse.models.store import load_model, save_model
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.operators.merge import first_per_key
from ratehouse.schemas import RATE_KEY
from ratehouse.session import checkpoint
from ratehouse.views.changes import COMMIT_ORDER, get_valid_messages
from ratehouse.views.returns import BY_CODE_AND_DATE, EPSILON
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

JUMP_MODEL = "jump_risk"
CORRECTION_MODEL = "correction_risk"
CORRECTION_WINDOW_MS = 7 * DAY_MS

_JUMP_BIN_EDGES = {
    "is_weekend": [1],
    "gap_days": [2, 4],
    "last_change": [-0.5, -0.03, 0.03, 0.5],
    "recent_swing": [0.002, 0.005, 0.01, 0.02, 0.04],
    "usual_swing": [0.002, 0.005, 0.01, 0.02],
    "jump_share": [0.001, 0.02, 0.06],
}
_CORRECTION_BIN_EDGES = {
    "is_positive": [1],
    "move": [EPSILON, 0.002, 0.005, 0.01, 0.02, 0.05, 0.5],
    "nearest_move": [EPSILON, 0.005, 0.02, 0.5],
    "surprise": [0.5, 1, 2, 4, 10],
}
# Cap on the absolute change, so that a mistyped rate does not dominate a currency's average volatility.
_MAX_SWING = 0.1


def _preceding_rows_window(window_spec: str, num_rows: int | str = "UNBOUNDED") -> str:
    return f"OVER ({window_spec} ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING)"


def build_jump_examples(
    rates: DataFrame, threshold: Decimal = JUMP_THRESHOLD
) -> DataFrame:
    """Build the `jumped` label and the calendar and lag features for each rate whose previous value is positive."""
    changes = (
        rates.selectExpr(
            *RATE_KEY,
            f"datediff(rate_date, lag(rate_date) OVER ({BY_CODE_AND_DATE})) AS gap_days",
            f"lag(value) OVER ({BY_CODE_AND_DATE}) AS prev_value",
            "value AS new_value",
        )
        .withColumn("jumped", rose_by(threshold))
        .selectExpr(
            "*",
            "if(prev_value > 0, double(new_value) / double(prev_value) - 1, NULL) AS change",
        )
    )
    capped_abs_change = f"if(abs(change) > {_MAX_SWING}, {_MAX_SWING}, abs(change))"
    features = changes.selectExpr(
        "*",
        "int(weekday(rate_date) >= 5) AS is_weekend",
        f"lag(change) OVER ({BY_CODE_AND_DATE}) AS last_change",
        f"avg({capped_abs_change}) {_preceding_rows_window(BY_CODE_AND_DATE, 7)} AS recent_swing",
        f"avg({capped_abs_change}) {_preceding_rows_window(BY_CODE_AND_DATE)} AS usual_swing",
        f"avg(int(jumped)) {_preceding_rows_window(BY_CODE_AND_DATE)} AS jump_share",
    )
    return features.where("prev_value > 0").selectExpr(
        *RATE_KEY, "jumped", *_JUMP_BIN_EDGES
    )


def _get_first_publications(change_log: DataFrame) -> DataFrame:
    """Return each rate's first create event, flagged `corrected` if an update changed its value within a week."""
    writes = get_valid_messages(change_log).where("op IN ('c', 'u')")
    writes = checkpoint(
        writes.selectExpr(*RATE_KEY, *COMMIT_ORDER, "op", "ts_ms", "value", "nominal")
    )
    first_creates = first_per_key(
        writes.where("op = 'c'"), RATE_KEY, COMMIT_ORDER
    ).selectExpr(*RATE_KEY, "struct(lsn, ts_ms, value, nominal) AS first")
    is_correction = f"""op = 'u' AND lsn > first.lsn AND value <> first.value
        AND try_subtract(ts_ms, first.ts_ms) <= {CORRECTION_WINDOW_MS}"""
    flagged = join_group_aggregates(writes, first_creates, RATE_KEY).selectExpr(
        *RATE_KEY, "first.*", f"{is_correction} AS corrects"
    )
    return aggregate_by(
        flagged,
        [*RATE_KEY, "lsn", "ts_ms", "value", "nominal"],
        "bool_or(corrects) AS corrected",
    )


def build_correction_examples(change_log: DataFrame) -> DataFrame:
    """Build each first publication's `corrected` label and features comparing it with the currency's prior rates."""
    window_spec = "PARTITION BY char_code ORDER BY ts_ms, lsn, rate_date"
    lag_diffs = [
        f"abs(level - lag(level, {offset}) IGNORE NULLS OVER ({window_spec}))"
        for offset in (1, 2, 3)
    ]
    avg_move = f"avg(if(nearest_move > {_MAX_SWING}, NULL, nearest_move)) {_preceding_rows_window(window_spec)}"
    return (
        _get_first_publications(change_log)
        .selectExpr(
            "*",
            "ln(double(value) / greatest(nominal, 1)) AS level",
            "int(value > 0) AS is_positive",
        )
        .selectExpr(
            "*",
            f"{lag_diffs[0]} AS move",
            f"least({', '.join(lag_diffs)}) AS nearest_move",
        )
        .selectExpr("*", f"nearest_move / ({avg_move} + 1e-4) AS surprise")
        .selectExpr(*RATE_KEY, "ts_ms", "value", "corrected", *_CORRECTION_BIN_EDGES)
    )


def score(warehouse: Warehouse, model_name: str, examples: DataFrame) -> DataFrame:
    """Add a `risk` column to `examples` using the latest saved version of the model."""
    return examples.withColumn(
        "risk", Scorecard(**load_model(warehouse, model_name)["scorecard"]).risk()
    )


def _train(
    warehouse: Warehouse,
    model_name: str,
    train_df: DataFrame,
    holdout_df: DataFrame,
    bins: BinEdges,
    label_col: str,
) -> tuple[DataFrame, EvaluationMetrics]:
    scorecard = fit_scorecard(train_df, bins, label_col)
    scored = holdout_df.withColumn("risk", scorecard.risk()).drop(*bins)
    metrics = evaluate_scorecard(scored, label_col)
    save_model(
        warehouse,
        model_name,
        {"scorecard": asdict(scorecard), "held_out": asdict(metrics)},
    )
    log.info("Trained %s; on the held-out period: %s", model_name, metrics)
    return scored, metrics


def train_jump_risk(
    warehouse: Warehouse, rates: DataFrame, holdout_start: date
) -> tuple[DataFrame, EvaluationMetrics]:
    """Train and save a model on the rates before `holdout_start`; return the scored holdout set and its metrics."""
    examples = checkpoint(build_jump_examples(rates))
    train_df = examples.where(f"rate_date < DATE'{holdout_start}'")
    holdout_df = examples.where(f"rate_date >= DATE'{holdout_start}'")
    return _train(
        warehouse, JUMP_MODEL, train_df, holdout_df, _JUMP_BIN_EDGES, "jumped"
    )


def train_correction_risk(
    warehouse: Warehouse,
    change_log: DataFrame,
    holdout_start: datetime,
    holdout_end: datetime,
) -> tuple[DataFrame, EvaluationMetrics]:
    """Train and save a model; return the scored rates published in the holdout period and their metrics.

    Training ends a week before the holdout period to avoid leakage: no training label depends on events within it.
    """
    examples = checkpoint(build_correction_examples(change_log))
    start_ms = epoch_millis(holdout_start)
    end_ms = epoch_millis(holdout_end)
    train_df = examples.where(f"ts_ms < {start_ms - CORRECTION_WINDOW_MS}")
    holdout_df = examples.where(f"ts_ms >= {start_ms} AND ts_ms < {end_ms}").drop(
        "ts_ms"
    )
    return _train(
        warehouse,
        CORRECTION_MODEL,
        train_df,
        holdout_df,
        _CORRECTION_BIN_EDGES,
        "corrected",
    )

"""Test the models against full-table NumPy reference implementations and holdout labels."""

import statistics
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from ratehouse import defaults, schemas
from ratehouse.catalog import get_sql_statement
from ratehouse.functions.dates import epoch_millis
from ratehouse.models import behaviour, comovement, queries, risks
from ratehouse.models.store import load_model
from ratehouse.sources.inputs import read_input
from tests.made_up import frame, make_rate, utc, write_inputs
from tests.support import (
    assert_same_rows,
    to_multiset,
    group_by_key,
    read_input_rows,
    only,
    records,
)

QUARTER_DAYS = [defaults.QUARTER_START + timedelta(n) for n in range(92)]


@pytest.fixture
def large_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture
def returns(duck) -> dict[str, dict[date, float]]:
    rows_by_code = group_by_key(
        records(
            duck.sql(get_sql_statement("log_returns")).filter("log_return IS NOT NULL")
        ),
        "char_code",
    )
    return {
        code: {row["rate_date"]: row["log_return"] for row in rows}
        for (code,), rows in rows_by_code.items()
    }


def build_return_vectors(
    returns: dict[str, dict[date, float]], min_moves: int
) -> dict[str, np.ndarray]:
    vectors = {
        code: np.array([daily_returns.get(day, 0.0) for day in QUARTER_DAYS])
        for code, daily_returns in sorted(returns.items())
    }
    return {
        code: vector
        for code, vector in vectors.items()
        if (abs(vector) > 1e-9).sum() >= min_moves
    }


def area_under_roc(rows: list[dict], label_col: str) -> float:
    positive_scores, negative_scores = (
        np.sort([row["risk"] for row in rows if row[label_col] == label])
        for label in (True, False)
    )
    doubled_ranks = np.searchsorted(
        negative_scores, positive_scores, "left"
    ) + np.searchsorted(negative_scores, positive_scores, "right")
    return doubled_ranks.sum() / 2 / len(positive_scores) / len(negative_scores)


def test_alert_thresholds_match_reference_sigma_clipping(spark, data_dir, returns):
    expected = []
    for code, daily_returns in (
        (code, daily_returns)
        for code, daily_returns in returns.items()
        if len(daily_returns) >= 20
    ):
        sample, inliers, iterations = [], list(daily_returns.values()), -1
        while inliers != sample:
            sample, iterations = inliers, iterations + 1
            mean, half_width = statistics.fmean(sample), 3 * statistics.stdev(sample)
            inliers = [
                value for value in sample if abs(value - mean) <= half_width + 1e-9
            ]
        counts = {
            "return_count": len(daily_returns),
            "kept_count": len(sample),
            "rounds": iterations,
        }
        expected.append(
            {
                "char_code": code,
                **counts,
                "lower_bound": mean - half_width,
                "upper_bound": mean + half_width,
            }
        )
    assert_same_rows(queries.clipped_alert_thresholds(spark, data_dir), expected)


def test_comoving_pairs_match_numpy_correlations(spark, data_dir, returns, tmp_path):
    values = [100 + n * n % 17 for n in range(len(QUARTER_DAYS))]
    pegs = {"PEG": 1, "PEGGED": 3}
    pegged_rates = [
        make_rate(day, code, pegs[code] * value)
        for code in pegs
        for day, value in zip(QUARTER_DAYS, values)
    ]
    input_dir = write_inputs(
        tmp_path,
        {
            schemas.ODS_RATES: read_input_rows(data_dir, schemas.ODS_RATES)
            + pegged_rates
        },
    )
    returns |= dict.fromkeys(pegs, dict(zip(QUARTER_DAYS[1:], np.diff(np.log(values)))))

    pairs = combinations(build_return_vectors(returns, 40).items(), 2)
    correlations = [
        {"code_a": a, "code_b": b, "correlation": np.corrcoef(x, y)[0, 1]}
        for (a, x), (b, y) in pairs
    ]
    expected = [pair for pair in correlations if pair["correlation"] >= 0.9]
    assert_same_rows(queries.comoving_currency_pairs(spark, input_dir), expected)


def test_market_factors_match_numpy_svd(spark, data_dir, returns):
    matrix = np.array(
        [
            vector / np.linalg.norm(vector)
            for vector in build_return_vectors(returns, 10).values()
        ]
    )
    _, singular_values, factors = np.linalg.svd(matrix)
    rates = read_input(spark, data_dir, schemas.ODS_RATES)
    actual = records(
        comovement.compute_market_factors(
            rates, QUARTER_DAYS[0], QUARTER_DAYS[-1], min_moves=10
        ).orderBy("rate_date")
    )
    assert len(actual) == 3 * 92
    for (factor_no,), rows in group_by_key(actual, "factor_no").items():
        loadings = np.array([row["loading"] for row in rows])
        factor = factors[factor_no - 1]
        assert loadings == pytest.approx(factor * np.sign(factor @ loadings), abs=1e-6)
        assert rows[0]["explained_share"] == pytest.approx(
            singular_values[factor_no - 1] ** 2 / len(matrix)
        )


def test_identical_series_yield_one_factor(spark):
    rows = [
        make_rate(day, code, 10 + n % 7)
        for n, day in enumerate(QUARTER_DAYS)
        for code in "ABCD"
    ]
    actual = records(
        comovement.compute_market_factors(
            frame(spark, schemas.ODS_RATES, rows), QUARTER_DAYS[0], QUARTER_DAYS[-1]
        )
    )
    assert to_multiset(actual, "factor_no") == {(1,): 92} and actual[0][
        "explained_share"
    ] == pytest.approx(1)


def test_clusters_currencies_by_behaviour(spark, data_dir, warehouse, returns):
    rates = read_input(spark, data_dir, schemas.ODS_RATES)
    actual = records(behaviour.cluster_currencies(warehouse, rates))
    assert {row["char_code"] for row in actual} == {
        code for code, daily_returns in returns.items() if len(daily_returns) >= 20
    }

    abs_returns = [np.abs(list(returns[row["char_code"]].values())) for row in actual]
    features = np.array(
        [
            [(values < 1e-9).mean(), (values >= 0.005).mean(), (values >= 0.05).mean()]
            for values in abs_returns
        ]
    )
    assert np.allclose(
        [
            [row[f"{kind}_share"] for kind in ("flat", "active", "jump")]
            for row in actual
        ],
        features,
    )

    cluster_ids = np.array([row["cluster_id"] for row in actual])
    assert set(cluster_ids) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((features - features[cluster_ids == cluster_id].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for cluster_id in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == cluster_ids).mean() >= 0.99
    assert (
        squared_distances.min(axis=0).sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )
    assert_same_rows(behaviour.assign_clusters(warehouse, rates), actual)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, warehouse):
    steps = {"FLAT": 0, "STILL": 0, "JUMPY": 5}
    rows = [
        make_rate(day, code, 10 + n % 2 * step)
        for n, day in enumerate(QUARTER_DAYS)
        for code, step in steps.items()
    ]
    actual = behaviour.cluster_currencies(
        warehouse, frame(spark, schemas.ODS_RATES, rows)
    )
    assert set(to_multiset(actual, "char_code", "cluster_id")) == {
        ("JUMPY", 0),
        ("FLAT", 1),
        ("STILL", 1),
    }


def test_jump_labels_match_reference(spark, data_dir, duck):
    expected = duck.sql("""
        SELECT rate_date, char_code, value >= 1.05 * lag(value::DECIMAL(30, 4)) OVER series AS jumped
        FROM ods_rates WINDOW series AS (PARTITION BY char_code ORDER BY rate_date)
        QUALIFY lag(value) OVER series > 0 AND rate_date >= DATE '2025-11-01'""")
    actual = queries.jump_risk_model(spark, data_dir)
    assert_same_rows(actual.where("risk BETWEEN 0 AND 1").drop("risk"), expected)


def test_correction_labels_match_reference(spark, data_dir, duck):
    messages = records(
        duck.sql(get_sql_statement("valid_rows")).order(
            "lsn, log_offset, log_partition"
        )
    )
    holdout_period = range(
        epoch_millis(utc(2025, 12, 1)), epoch_millis(utc(2026, 1, 18))
    )
    expected = []
    for rows in group_by_key(messages, *schemas.RATE_KEY).values():
        first_insert = next((row for row in rows if row["op"] == "c"), None)
        if first_insert and first_insert["ts_ms"] in holdout_period:
            changes_in_window = [
                row
                for row in rows
                if row["lsn"] > first_insert["lsn"]
                and row["ts_ms"] <= first_insert["ts_ms"] + 604_800_000
            ]
            corrected = any(
                row["op"] == "u" and row["value"] != first_insert["value"]
                for row in changes_in_window
            )
            expected.append(
                {
                    **only(first_insert, *schemas.RATE_KEY, "value"),
                    "corrected": corrected,
                }
            )
    actual = queries.correction_risk_model(spark, data_dir)
    assert_same_rows(actual.where("risk BETWEEN 0 AND 1").drop("risk"), expected)


def test_jump_risk_model_is_accurate_persisted_and_deterministic(
    spark, large_dir, warehouse
):
    rates = read_input(spark, large_dir, schemas.ODS_RATES)
    predictions, metrics = risks.train_jump_risk(
        warehouse, rates, defaults.JUMP_HOLDOUT_START
    )
    prediction_rows = records(predictions)
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(prediction_rows, "jumped")
    )
    assert metrics.area_under_roc >= 0.75
    assert load_model(warehouse, risks.JUMP_MODEL)["held_out"]["examples"] == len(
        prediction_rows
    )

    holdout_df = risks.build_jump_examples(rates).where("rate_date >= DATE'2025-11-01'")
    assert to_multiset(
        risks.score(warehouse, risks.JUMP_MODEL, holdout_df), *prediction_rows[0]
    ) == to_multiset(prediction_rows)
    retrained_predictions, _ = risks.train_jump_risk(
        warehouse, rates.repartition(5), defaults.JUMP_HOLDOUT_START
    )
    assert to_multiset(retrained_predictions) == to_multiset(prediction_rows)


def test_correction_risk_model_is_accurate(spark, large_dir):
    assert (
        area_under_roc(
            records(queries.correction_risk_model(spark, large_dir)), "corrected"
        )
        >= 0.75
    )


def test_jump_features_do_not_leak_current_or_future_rates(spark, awkward_dir):
    rates = read_input(spark, awkward_dir, schemas.ODS_RATES)
    modified_rates = rates.selectExpr(
        "* EXCEPT (value)", "if(rate_date < DATE'2025-11-20', value, 77) AS value"
    )
    before, after = (
        risks.build_jump_examples(df).where("rate_date = DATE'2025-11-20'")
        for df in (rates, modified_rates)
    )
    assert before.count() > 0
    assert_same_rows(after.drop("jumped"), before.drop("jumped"))


def test_correction_features_do_not_leak_future_messages(spark, awkward_dir):
    log = read_input(spark, awkward_dir, schemas.RATE_CHANGES)
    cutoff_ms = epoch_millis(utc(2025, 12, 1))
    truncated_log = log.where(
        f"try_cast(get_json_object(record_value, '$.ts_ms') AS bigint) <= {cutoff_ms}"
    )
    expected, actual = (
        risks.build_correction_examples(df).where(f"ts_ms <= {cutoff_ms}")
        for df in (log, truncated_log)
    )
    assert expected.count() > 0
    assert_same_rows(actual.drop("corrected"), expected.drop("corrected"))


def test_forecast_extrapolates_doubling_rate_and_excludes_ineligible_rows(
    spark, tmp_path
):
    days = QUARTER_DAYS[-10:]
    doubling_rates = [
        make_rate(day, "A", 2**n * (n + 1), nominal=n + 1) for n, day in enumerate(days)
    ]
    excluded_rates = [
        make_rate(date(2025, 9, 30), "A", 9),
        make_rate(QUARTER_DAYS[0], "A", 0),
        make_rate(QUARTER_DAYS[1], "A", 9, nominal=0),
    ]
    holdout_rates = [
        make_rate(date(2026, 1, 2), "A", 30, nominal=10),
        make_rate(date(2026, 1, 3), "A", -1),
    ]
    insufficient_history = [
        make_rate(day, "a", 1) for day in [*days[1:], date(2026, 1, 1)]
    ]
    input_dir = write_inputs(
        tmp_path,
        {
            schemas.ODS_RATES: doubling_rates
            + excluded_rates
            + holdout_rates
            + insufficient_history
        },
    )
    columns = ("char_code", "forecast_date", "train_rows", "forecast", "actual")
    expected = [
        ("A", date(2026, 1, n), 10, 512.0 * 2**n, 3.0 if n == 2 else None)
        for n in range(1, 8)
    ]
    assert_same_rows(
        queries.rate_trend_forecast(spark, input_dir),
        [dict(zip(columns, row)) for row in expected],
    )


def test_squared_base_rate_has_beta_two_despite_gaps(spark, tmp_path):
    base_rates = {day: 2 + n * n % 7 for n, day in enumerate(QUARTER_DAYS[:22])}
    rows = [
        *(
            make_rate(day, defaults.BASE_CODE, value)
            for day, value in base_rates.items()
        ),
        *(
            make_rate(
                day, "SQUARE", 0 if day == QUARTER_DAYS[5] else value**2, nominal=10
            )
            for day, value in base_rates.items()
        ),
        make_rate(QUARTER_DAYS[30], "SQUARE", 999),
        *(make_rate(day, "SHORT", base_rates[day]) for day in QUARTER_DAYS[:20]),
        *(make_rate(day, "FLAT", 7) for day in base_rates),
    ]
    (row,) = records(
        queries.base_currency_beta(
            spark, write_inputs(tmp_path, {schemas.ODS_RATES: rows})
        )
    )
    assert (row["char_code"], row["observations"]) == ("SQUARE", 20)
    assert (row["alpha"], row["beta"], row["r_squared"]) == pytest.approx(
        (0, 2, 1), abs=1e-9
    )

"""Test the generic operators on skewed data against native window functions or Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratehouse.operators import merge, series, similarity
from ratehouse.operators.components import find_component_roots
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.operators.ranking import add_dense_rank, top_n_per_period
from tests.support import (
    to_multiset,
    get_physical_plan,
    records,
    track_shuffle_records,
    session_settings,
)

TABLE_STATES = st.dictionaries(st.integers(0, 6), st.none() | st.integers(0, 2))
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def create_state_df(spark, state: dict):
    columns = {
        "k": pa.array(state.keys(), pa.int64()),
        "v": pa.array(state.values(), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys (a third and a fifth of the rows) and many ties and nulls."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 < 3 THEN 'warm' ELSE string(id % 701) END AS k",
        "id div 2000 AS coarse",
        "string(id) AS fine",
        "nullif(pmod(hash(id div 7), 4), 0) AS v",
    )


@few_examples
@given(stored=TABLE_STATES, incoming=TABLE_STATES)
def test_upsert_matches_dict_update(spark, stored, incoming):
    merged_rows = records(
        merge.upsert(
            create_state_df(spark, stored), create_state_df(spark, incoming), ["k"]
        )
    )
    actions = {k: "kept" for k in stored} | {
        k: "updated" if k in stored else "inserted" for k in incoming
    }
    assert to_multiset(merged_rows) == {
        (k, v, actions[k]): 1 for k, v in (stored | incoming).items()
    }


@few_examples
@given(old=TABLE_STATES, new=TABLE_STATES)
def test_applying_snapshot_diff_yields_new_state(spark, old, new):
    state = dict(old)
    for change in merge.diff_snapshots(
        create_state_df(spark, old), create_state_df(spark, new), ["k"], ["v"]
    ).collect():
        assert state.pop(change.k, "absent") == (
            "absent" if change.op == "c" else change.before_v
        )
        assert change.op != "u" or change.before_v != change.after_v
        if change.op != "d":
            state[change.k] = change.after_v
    assert state == new


def test_upsert_keeps_newer_rows_and_applies_column_rules(spark):
    schema = "k int, version int, first_seen int"
    stored_df = spark.createDataFrame([(1, 5, 50), (2, 5, 50), (3, None, 50)], schema)
    incoming_df = spark.createDataFrame(
        [(1, 4, 40), (2, 6, 60), (3, 0, 60), (4, 1, 10)], schema
    )
    column_rules = {"first_seen": "least(stored.first_seen, incoming.first_seen)"}
    assert set(
        to_multiset(
            merge.upsert(stored_df, incoming_df, ["k"], ["version"], column_rules)
        )
    ) == {
        (1, 5, 40, "kept"),
        (2, 6, 50, "updated"),
        (3, 0, 50, "updated"),
        (4, 1, 10, "inserted"),
    }


def test_segmented_windows_match_native_windows(skewed):
    segmented = series.Series.unbounded(skewed, ["k"], ["coarse", "fine"])
    actual = segmented.look(
        a=series.lag_struct("v", "fine"),
        b=series.lead_struct("v", "fine"),
        c=series.preceding_max("v"),
        d=series.running_count("v = 1"),
        e=series.series_length(),
        f=series.series_max("fine"),
    )
    window = "PARTITION BY k ORDER BY coarse, fine"
    expected = skewed.selectExpr(
        "fine",
        *(
            f"{window_fn}({column}) OVER ({window})"
            for window_fn in ("lag", "lead")
            for column in ("v", "fine")
        ),
        f"max(v) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"count_if(v = 1) OVER ({window})",
        "count(*) OVER (PARTITION BY k)",
        "max(fine) OVER (PARTITION BY k)",
    )
    assert set(
        actual.rows.selectExpr("fine", "a.*", "b.*", "c", "d", "e", "f").collect()
    ) == set(expected.collect())
    assert max(to_multiset(segmented.rows, "k", "segment").values()) < 6000 / 10


def test_deduplicated_windows_match_native_windows_and_limit_duplicate_shuffle(
    spark, skewed
):
    key_cols, order_cols = ["k"], ["coarse", "fine"]
    duplicates = spark.range(3000).selectExpr(
        "'hot' AS k", "0L AS coarse", "'3' AS fine", "7 AS v"
    )
    base_df = skewed.union(
        skewed.where("v = 1").selectExpr(*key_cols, *order_cols, "9 AS v")
    )
    window_exprs = {"a": series.lag_struct("v"), "b": series.running_count()}
    columns = ("k", "fine", "v", "a.v AS before", "b")

    def deduplicate(df):
        return merge.last_per_key(df, [*key_cols, *order_cols], ["v"])

    shuffle_totals = []
    for input_df in (base_df, base_df.union(duplicates)):
        expected = to_multiset(
            series.Series(deduplicate(input_df), key_cols, order_cols)
            .look(**window_exprs)
            .rows.selectExpr(*columns)
        )
        segmented, unsegmented = (
            factory(input_df, key_cols, order_cols)
            for factory in (series.Series.unbounded, series.Series)
        )
        assert (
            to_multiset(
                unsegmented.look_at_distinct(deduplicate, **window_exprs).selectExpr(
                    *columns
                )
            )
            == expected
        )
        with track_shuffle_records(spark) as shuffles:
            assert (
                segmented.is_split
                and to_multiset(
                    segmented.look_at_distinct(deduplicate, **window_exprs).selectExpr(
                        *columns
                    )
                )
                == expected
            )
        shuffle_totals.append(sum(shuffles))
    assert shuffle_totals[1] - shuffle_totals[0] < duplicates.count() / 10


def test_consecutive_runs_are_independent_of_segmentation(skewed):
    series_args = skewed, ["k"], ["coarse", "fine"]
    segmented, unsegmented = (
        series.find_consecutive_runs(factory(*series_args), ["v"], ["fine"])
        for factory in (series.Series.unbounded, series.Series)
    )
    columns = (
        "k",
        "fine",
        "v",
        "run_no",
        "run_length",
        "run_end.fine AS last",
        "next_run.fine AS next",
    )
    assert to_multiset(segmented.selectExpr(*columns)) == to_multiset(
        unsegmented.selectExpr(*columns)
    )
    assert sum(row.run_length for row in segmented.collect()) == 6000


def test_ranks_match_native_dense_rank(skewed):
    scored_df = skewed.selectExpr(
        "k",
        "fine",
        "cast(if(v = 1, 3, pmod(hash(fine), 90) / 10) AS decimal(38,18)) AS score",
    )
    expected = scored_df.selectExpr(
        "fine", "dense_rank() OVER (PARTITION BY k ORDER BY score DESC) AS rank"
    )
    assert to_multiset(
        add_dense_rank(scored_df, ["k"], "score", "fine", "rank"), "fine", "rank"
    ) == to_multiset(expected)
    assert to_multiset(
        top_n_per_period(scored_df, ["k"], "score", 3, "rank"), "fine", "rank"
    ) == to_multiset(expected.where("rank <= 3"))


def test_upsert_with_version_ordering_and_custom_column_rule(spark):
    stored_df = spark.sql(
        "VALUES (1, 5, 'old', 10), (2, 5, 'old', 10) AS rows(k, version, text, seen)"
    )
    incoming_df = spark.sql(
        "VALUES (1, 4, 'new', 9), (2, 5, 'new', 11), (3, 1, 'new', 7) AS rows(k, version, text, seen)"
    )
    merged_df = merge.upsert(
        stored_df,
        incoming_df,
        ["k"],
        ["version"],
        {"seen": "least(stored.seen, incoming.seen)"},
    )
    assert set(to_multiset(merged_df)) == {
        (1, 5, "old", 9, "kept"),
        (2, 5, "new", 10, "updated"),
        (3, 1, "new", 7, "inserted"),
    }


def test_group_aggregate_join_splits_skewed_partition(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_group_aggregates(
            skewed, aggregate_by(skewed, ["k"], "count(*) AS n"), ["k"]
        )
        assert sum(row.n == 2000 for row in joined_df.collect()) == 2000
        assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(10_000), 1500)
    chain = nodes[:900]
    star = nodes[900:1400]
    cycle = nodes[1400:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (-1, -1),
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    assert to_multiset(roots) == {
        (node, min(component)): 1
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    }


def test_correlated_pairs_with_many_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ROWS", 100)
    sample_normal = np.random.default_rng(5).standard_normal
    base_vectors = sample_normal((400, 60))
    matrix = np.vstack(
        [
            base_vectors,
            base_vectors[:200] + 0.45 * sample_normal((200, 60)),
            sample_normal(60) + 0.1 * sample_normal((300, 60)),
        ]
    )
    codes = [f"{n:04d}" for n in range(len(matrix))]
    vectors = spark.createDataFrame(
        pa.table({"code": [*codes, "flat"], "vector": [*matrix.tolist(), [1.0] * 60]})
    )

    actual = similarity.find_correlated_pairs(vectors, "code", "vector", 0.9).collect()
    exact_correlations = np.corrcoef(matrix)
    pairs = {(int(a), int(b)) for a, b, _ in actual}
    expected = set(zip(*np.nonzero(np.triu(exact_correlations >= 0.9, 1))))
    assert (
        len(pairs) == len(actual) and pairs <= expected and len(expected - pairs) <= 1
    )
    assert all(
        abs(correlation - exact_correlations[int(a), int(b)]) < 1e-12
        for a, b, correlation in actual
    )


@pytest.mark.parametrize("bits, miss_rate", [(12, 0.001), (8, 0.05)])
def test_recall_at_correlation_threshold_is_independent_of_other_rows(
    spark, bits, miss_rate
):
    def normalise_rows(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - matrix.mean(axis=1, keepdims=True)
        return centred / np.linalg.norm(centred, axis=1, keepdims=True)

    anchors, noise = map(
        normalise_rows, np.random.default_rng(6).standard_normal((2, 300, 92))
    )
    noise = normalise_rows(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    matrix = np.stack(
        [anchors, 0.9001 * anchors + (1 - 0.9001**2) ** 0.5 * noise], axis=1
    ).reshape(-1, 92)
    vectors = spark.createDataFrame(
        pa.table({"code": [f"{n:03d}" for n in range(600)], "vector": matrix.tolist()})
    )
    all_matches, subset_matches = (
        set(
            to_multiset(
                similarity.find_correlated_pairs(
                    df, "code", "vector", 0.9, miss_rate, bits
                ),
                "name_a",
            )
        )
        for df in (vectors, vectors.where("code < '100'"))
    )
    assert len(all_matches) >= 0.9 * 300 and subset_matches == {
        name for name in all_matches if name < ("100",)
    }

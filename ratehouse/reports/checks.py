"""Data quality checks for constraints that file storage does not enforce, and reconciliation between layers."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, struct

from ratehouse.functions.dates import (
    FACT_DATE_KEY_RANGE,
    date_key,
    date_parts,
    in_fact_range,
)
from ratehouse.functions.sql import all_not_null
from ratehouse.operators.frames import union_by_name, aggregate_by
from ratehouse.schemas import RATE_COLUMNS, RATE_KEY
from ratehouse.session import write_scratch_table
from ratehouse.views.star import Star

_LAYERS = ("raw", "stg", "ods", "fact")


def count_nulls(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Return the row count, null count and pass/fail flag for each required column of each table."""

    def count_table_nulls(
        name: str, df: DataFrame, required_columns: Sequence[str]
    ) -> DataFrame:
        map_args = ", ".join(
            f"'{column}', count_if({column} IS NULL)" for column in required_columns
        )
        table_counts = df.selectExpr(
            "count(*) AS row_count", f"map({map_args}) AS nulls"
        )
        return table_counts.selectExpr(
            f"'{name}' AS table_name",
            "row_count",
            "explode(nulls) AS (column_name, null_count)",
        )

    counts = union_by_name(
        count_table_nulls(name, *table) for name, table in tables.items()
    )
    return counts.selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "null_count = 0 AS passed",
    )


def find_duplicate_keys(
    tables: Mapping[str, DataFrame], key_columns: Sequence[str] = RATE_KEY
) -> DataFrame:
    """Return each table's duplicate keys, ignoring keys with nulls. `distinct_rows = 1` means exact duplicates.

    Keys are counted first so that full rows are shuffled only for duplicate keys. Writing those keys to a scratch
    table gives Spark the size statistics it needs to decide whether to broadcast them.
    """
    combined = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in tables.items()
    )
    join_keys = ["table_name", *key_columns]
    counts = aggregate_by(
        combined.where(all_not_null(key_columns)), join_keys, "count(*) AS row_count"
    )
    duplicates = write_scratch_table(counts.where("row_count > 1"), "repeated-keys")
    return aggregate_by(
        combined.join(duplicates, join_keys).distinct(),
        duplicates.columns,
        "count(*) AS distinct_rows",
    )


def count_key_violations(
    constraints: Sequence[tuple[str, DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count duplicate keys and surplus rows for each (table name, DataFrame, key columns), with a pass/fail flag."""

    def count_violations(
        name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        return aggregate_by(
            df.dropna(subset=list(key_columns)), key_columns, "count(*) AS copies"
        ).selectExpr(
            f"'{name}' AS table_name",
            f"'{', '.join(key_columns)}' AS key_columns",
            "count_if(copies > 1) AS repeated_keys",
            "nvl(sum(copies - 1), 0) AS surplus_rows",
        )

    return union_by_name(
        count_violations(*constraint) for constraint in constraints
    ).selectExpr("*", "repeated_keys = 0 AS passed")


def find_invalid_date_parts(dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Return date dimension values that are inconsistent with `full_date`, with the number of affected facts."""
    stack_args = ", ".join(
        f"'{name}', string({name}), string(expected.{name})" for name in dates.columns
    )
    fact_counts = aggregate_by(
        facts.selectExpr("rate_date_key AS date_key"), ["date_key"], "count(*) AS facts"
    )
    return (
        dates.withColumn("expected", struct(*date_parts("full_date")))
        .selectExpr(
            "date_key",
            f"stack({len(dates.columns)}, {stack_args}) AS (column_name, stored_value, expected_value)",
        )
        .where("NOT stored_value <=> expected_value")
        .join(fact_counts, "date_key", "left")
        .fillna({"facts": 0})
    )


def _with_dimension_flags(
    df: DataFrame, dates: DataFrame, currencies: DataFrame, currency_join_key: str
) -> DataFrame:
    date_lookup = dates.selectExpr("date_key AS rate_date_key", "true AS has_date")
    currency_lookup = currencies.selectExpr(
        "currency_key", "char_code", "true AS has_currency"
    )
    flagged = df.join(date_lookup, "rate_date_key", "left").join(
        currency_lookup, currency_join_key, "left"
    )
    return flagged.selectExpr(
        "*",
        "has_date IS NULL AS missing_date",
        "has_currency IS NULL AS missing_currency",
    )


def find_orphan_facts(star: Star) -> DataFrame:
    """Return facts with no matching date or currency dimension row, which an inner join would drop."""
    flagged = _with_dimension_flags(
        star.facts, star.dates, star.currencies, "currency_key"
    )
    return flagged.where("missing_date OR missing_currency").select(
        "rate_date_key",
        "currency_key",
        "rate_value",
        "missing_date",
        "missing_currency",
    )


def resolve_keys(
    rates: DataFrame, dates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Look up each rate's keys in the existing dimensions and report any missing keys in `outcome`."""
    keyed_rates = rates.withColumn("rate_date_key", date_key("rate_date"))
    outcome_expr = """
        CASE WHEN missing_date AND missing_currency THEN 'neither'
             WHEN missing_date THEN 'no_date'
             WHEN missing_currency THEN 'no_currency'
             ELSE 'resolved'
        END"""
    return _with_dimension_flags(
        keyed_rates, dates, currencies, "char_code"
    ).selectExpr(
        *RATE_KEY,
        "if(missing_date, NULL, rate_date_key) AS rate_date_key",
        "currency_key",
        "value AS rate_value",
        f"{outcome_expr} AS outcome",
    )


def observe_key_resolution(
    df: DataFrame, observation: Observation | str = "key_resolution"
) -> DataFrame:
    """Attach read, resolved and dropped row count metrics to the output of `resolve_keys`, reported on execution."""
    metrics = {
        "read": "true",
        "resolved": "outcome = 'resolved'",
        "dropped": "outcome <> 'resolved'",
    }
    return df.observe(
        observation,
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in metrics.items()
        ),
    )


def find_out_of_range_dates(
    rate_tables: Mapping[str, DataFrame], fact_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per table and date key outside the fact table's accepted range, labelled 'before' or 'after'."""
    keyed_tables = {
        name: df.withColumn("rate_date_key", date_key("rate_date"))
        for name, df in rate_tables.items()
    }
    date_keys = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "rate_date_key AS date_key")
        for name, df in {**keyed_tables, **fact_tables}.items()
    )
    out_of_range = date_keys.where(~in_fact_range(col("date_key")))
    labelled = out_of_range.selectExpr(
        "*", f"if(date_key < {FACT_DATE_KEY_RANGE.start}, 'before', 'after') AS side"
    )
    return aggregate_by(labelled, labelled.columns, "count(*) AS row_count")


def _union_layers(
    raw: DataFrame, staging: DataFrame, cleansed: DataFrame, facts: DataFrame
) -> DataFrame:
    layers = zip(_LAYERS, (raw, staging, cleansed, facts))
    return union_by_name(
        df.selectExpr(f"'{layer}' AS layer", "*") for layer, df in layers
    )


def reconcile_layers(
    raw: DataFrame, staging: DataFrame, cleansed: DataFrame, star: Star
) -> DataFrame:
    """Compare adjacent layers by day: count matching, differing, missing and extra rates, and sum the differences.

    Pivoting a rate's values from all four layers into one row takes a single shuffle instead of three outer joins.
    """
    facts = star.rates().selectExpr(*RATE_KEY, "rate_value AS value")
    pivoted = aggregate_by(
        _union_layers(raw, staging.where(all_not_null(RATE_COLUMNS)), cleansed, facts),
        RATE_KEY,
        *(
            f"max(value) FILTER (WHERE layer = '{layer}') AS {layer}"
            for layer in ("raw", "ods", "fact")
        ),
        "(max(struct(event_ts, value)) FILTER (WHERE layer = 'stg')).value AS stg",
    )
    stack_args = ", ".join(
        f"'{source}_to_{target}', {source}, {target}"
        for source, target in zip(_LAYERS, _LAYERS[1:])
    )
    layer_pairs = pivoted.selectExpr(
        "rate_date", f"stack({len(_LAYERS) - 1}, {stack_args}) AS (hop, up, down)"
    )
    return aggregate_by(
        layer_pairs.where("up IS NOT NULL OR down IS NOT NULL"),
        ["hop", "rate_date"],
        "count_if(up = down) AS matching",
        "count_if(up <> down) AS differing",
        "count_if(down IS NULL) AS missing",
        "count_if(up IS NULL) AS extra",
        "sum(cast(nvl(up, 0) - nvl(down, 0) AS decimal(28,4))) AS value_gap",
    )


def check_freshness(
    raw: DataFrame,
    staging: DataFrame,
    cleansed: DataFrame,
    star: Star,
    as_of_date: date,
) -> DataFrame:
    """Return each code's latest date per layer up to `as_of_date`, and how many days its facts lag the raw layer."""
    date_filter = f"rate_date <= DATE'{as_of_date}'"
    facts = aggregate_by(
        star.dated(star.facts).where(date_filter),
        ["currency_key"],
        "max(rate_date) AS rate_date",
    )
    latest_dates = aggregate_by(
        _union_layers(raw, staging, cleansed, star.coded(facts)).where(
            f"char_code IS NOT NULL AND {date_filter}"
        ),
        ["char_code"],
        *(
            f"max(rate_date) FILTER (WHERE layer = '{layer}') AS {layer}_date"
            for layer in _LAYERS
        ),
    )
    return latest_dates.selectExpr("*", "datediff(raw_date, fact_date) AS days_behind")

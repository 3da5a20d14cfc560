"""Reports on currency attribute history, code spelling variants and code lineage."""

from datetime import date

from pyspark.sql import DataFrame

from ratehouse.functions.dates import OPEN_END_DATE
from ratehouse.functions.sql import struct_of
from ratehouse.operators.components import find_component_roots
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.operators.merge import last_per_key
from ratehouse.operators.series import Series, find_consecutive_runs
from ratehouse.schemas import CURRENCY_ATTRIBUTES
from ratehouse.session import checkpoint

# Uppercase Cyrillic letters and their Latin homoglyphs, matched by position.
_CYRILLIC = "АВЕКМНОРСТХ"
_LATIN = "ABEKMHOPCTX"


def build_attribute_history(rates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 currency dimension with one row per code and period of unchanged attributes."""
    series = Series(
        rates.select("char_code", "rate_date", *CURRENCY_ATTRIBUTES),
        ["char_code"],
        ["rate_date"],
    )
    return find_consecutive_runs(
        series, list(CURRENCY_ATTRIBUTES), ahead=["rate_date"]
    ).selectExpr(
        "char_code",
        "int(run_no) AS version",
        *CURRENCY_ATTRIBUTES,
        "rate_date AS effective_from",
        f"nvl(date_sub(next_run.rate_date, 1), DATE'{OPEN_END_DATE}') AS effective_to",
        "next_run IS NULL AS is_current",
        "run_length AS rate_count",
    )


def find_outdated_attributes(
    rates: DataFrame, dimension: DataFrame, as_of_date: date
) -> DataFrame:
    """Return dimension attributes that differ from the code's latest rate up to `as_of_date`, with both values.

    The dimension takes a code's attributes from its earliest rate, so later name or nominal changes are not applied.
    """
    published = rates.where(f"rate_date <= DATE'{as_of_date}'").selectExpr(
        "char_code", "rate_date", f"{struct_of(CURRENCY_ATTRIBUTES)} AS latest"
    )
    stack_args = ", ".join(
        f"'{name}', string({name}), string(latest.{name})"
        for name in CURRENCY_ATTRIBUTES
    )
    return (
        dimension.join(
            last_per_key(published, ["char_code"], ["rate_date"]), "char_code"
        )
        .selectExpr(
            "currency_key",
            "char_code",
            "rate_date AS latest_date",
            f"stack({len(CURRENCY_ATTRIBUTES)}, {stack_args}) AS (attribute, stored_value, latest_value)",
        )
        .where("stored_value <> latest_value")
    )


def find_spelling_variants(rates: DataFrame) -> DataFrame:
    """Return codes that differ from another only in case, padding or homoglyphs, with the most frequent spelling."""
    spellings = aggregate_by(
        rates,
        ["char_code"],
        "count(*) AS row_count",
        "min(rate_date) AS first_date",
        "max(rate_date) AS last_date",
    )
    normalise_expr = f"translate(upper(trim(char_code)), '{_CYRILLIC}', '{_LATIN}')"
    codes = checkpoint(spellings.selectExpr("*", f"{normalise_expr} AS normal_code"))
    groups = aggregate_by(
        codes,
        ["normal_code"],
        "count(*) AS spellings",
        "min(struct(-row_count, char_code)).char_code AS preferred_code",
    )
    return join_group_aggregates(
        codes, groups.where("spellings > 1"), ["normal_code"]
    ).select(
        "char_code",
        "normal_code",
        "preferred_code",
        "row_count",
        "first_date",
        "last_date",
    )


def resolve_lineages(rates: DataFrame) -> DataFrame:
    """Assign each code to a lineage, the connected component of codes linked by shared publisher ids."""
    code_ids = checkpoint(
        aggregate_by(rates, ["char_code", "val_id"], "max(rate_date) AS last_date")
    )
    # Link each id's codes to its minimum code to connect them without generating every pair.
    id_stats = aggregate_by(
        code_ids.where("val_id <> ''"),
        ["val_id"],
        "min(char_code) AS least_code",
        "count(*) AS codes",
    )
    edges = join_group_aggregates(code_ids, id_stats.where("codes > 1"), ["val_id"])
    roots = find_component_roots(edges, "char_code", "least_code").withColumnRenamed(
        "node", "char_code"
    )

    codes = aggregate_by(code_ids, ["char_code"], "max(last_date) AS last_date").join(
        roots, "char_code", "left"
    )
    members = codes.selectExpr(
        "char_code", "nvl(root, char_code) AS lineage_code", "last_date"
    )
    lineage_stats = aggregate_by(
        members,
        ["lineage_code"],
        "count(*) AS lineage_size",
        "min(struct(-unix_date(last_date), char_code)).char_code AS latest_code",
    )
    return join_group_aggregates(
        members.drop("last_date"), lineage_stats, ["lineage_code"]
    )

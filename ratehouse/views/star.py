"""Views over the star schema: denormalised rates, changes between consecutive rates, and monthly averages.

The currency dimension grows with the data, so these joins have no broadcast hints; Spark decides based on size. A
currency has at most one rate per day, so each per-currency window partition is bounded by the number of days.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratehouse.functions.rates import exact_mean
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.ranking import top_n_per_period
from ratehouse.schemas import DIM_CURRENCY, DIM_DATE, FACT_RATES, RATE
from ratehouse.sources.inputs import read_input
from ratehouse.warehouse import Warehouse

STAR_TABLES = (FACT_RATES, DIM_DATE, DIM_CURRENCY)
TOP_N = 5
MONTH_AND_CODE = ("month_start", "char_code")


@dataclass(frozen=True)
class Star:
    """The rate fact table with its date and currency dimensions."""

    facts: DataFrame
    dates: DataFrame
    currencies: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Read the star schema from a directory of input tables."""
        return cls(*(read_input(spark, data_dir, spec) for spec in STAR_TABLES))

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Star":
        """Read the current star schema from a warehouse."""
        return cls(*(warehouse[spec].read() for spec in STAR_TABLES))

    def dated(self, df: DataFrame) -> DataFrame:
        """Join the date dimension to add `rate_date` and `month_start`, dropping unmatched rows."""
        dates_df = self.dates.selectExpr(
            "date_key AS rate_date_key", "full_date AS rate_date", "month_start"
        )
        return df.join(dates_df, "rate_date_key")

    def coded(self, df: DataFrame) -> DataFrame:
        """Join the currency dimension to add `char_code`, dropping unmatched rows."""
        return df.join(
            self.currencies.selectExpr("currency_key", "char_code"), "currency_key"
        )

    def rates(self) -> DataFrame:
        """Return the facts inner-joined to both dimensions."""
        return self.coded(self.dated(self.facts))

    def steps(self) -> DataFrame:
        """Return each fact's `new_value` with the `prev_value` and `prev_load_ts` of the currency's previous fact.

        The lag spans date gaps, and a fact missing from the date dimension still counts as the previous fact.
        """
        currency_window = "OVER (PARTITION BY char_code ORDER BY rate_date_key)"
        lagged_df = self.coded(self.facts).selectExpr(
            "rate_date_key",
            "char_code",
            f"lag(rate_value) {currency_window} AS prev_value",
            "rate_value AS new_value",
            f"lag(load_ts) {currency_window} AS prev_load_ts",
            "load_ts",
        )
        return self.dated(lagged_df)


def compute_monthly_means(
    rates_df: DataFrame, value_column: str, scale: int = 4
) -> DataFrame:
    """Compute the `rate_count` and unrounded `mean` of a decimal column per `month_start` and currency code."""
    # The count matches the one inside the mean and is listed after it, so selecting only the mean reuses the shuffle.
    return aggregate_by(
        rates_df,
        MONTH_AND_CODE,
        f"{exact_mean(value_column, scale)} AS mean",
        f"count({value_column}) AS rate_count",
    )


def get_monthly_top_rates(
    rates_df: DataFrame, value_column: str, places: int = TOP_N
) -> DataFrame:
    """Return the currencies with the highest average rate in each month, ranked before rounding."""
    return rank_monthly_means(compute_monthly_means(rates_df, value_column), places)


def rank_monthly_means(means_df: DataFrame, places: int = TOP_N) -> DataFrame:
    """Rank the output of `compute_monthly_means` and keep the top `places` ranks in each month."""
    ranked_df = top_n_per_period(
        means_df, ["month_start"], "mean", places, "rank_in_month"
    )
    return ranked_df.selectExpr(
        *MONTH_AND_CODE,
        f"cast(mean AS {RATE}) AS avg_rate",
        "rate_count",
        "rank_in_month",
    )


def get_month_boundary_rows(
    df: DataFrame, series_keys: Sequence[str], month_expr: str, date_column: str
) -> DataFrame:
    """Return the first and last row of each series in each month.

    A change across a month boundary can only involve these rows, so unchanged months can be reduced to them
    before the shuffle that a window function requires.
    """
    row_struct = f"struct({', '.join([date_column, *(name for name in df.columns if name not in (*series_keys, date_column))])})"
    boundary_agg = (
        f"array_distinct(array(min({row_struct}), max({row_struct}))) AS edges"
    )
    monthly_df = aggregate_by(
        df.selectExpr("*", f"{month_expr} AS month"),
        [*series_keys, "month"],
        boundary_agg,
    )
    return monthly_df.selectExpr(*series_keys, "inline(edges)")

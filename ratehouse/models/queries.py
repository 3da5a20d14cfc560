"""Named queries that run the models on a directory of input tables. Models are saved to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse import defaults
from ratehouse.models import bands, behaviour, comovement, regression, risks
from ratehouse.operators.frames import ensure_parallelism
from ratehouse.schemas import ODS_RATES, RATE_CHANGES
from ratehouse.sources.inputs import read_input
from ratehouse.warehouse import Warehouse

_QUARTER = (defaults.QUARTER_START, defaults.QUARTER_END)


def clipped_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's alert band from its returns, after removing outliers by sigma clipping."""
    return bands.sigma_clipped_bands(read_input(spark, data_dir, ODS_RATES))


def rate_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each currency's trend over the quarter by one week, returning forecasts and actuals."""
    return regression.forecast_trend(read_input(spark, data_dir, ODS_RATES), *_QUARTER)


def base_currency_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's beta against the base currency."""
    return regression.compute_base_betas(
        read_input(spark, data_dir, ODS_RATES), defaults.BASE_CODE
    )


def comoving_currency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currency pairs that were highly correlated over the quarter, such as undeclared pegs."""
    return comovement.find_comoving_pairs(
        read_input(spark, data_dir, ODS_RATES), *_QUARTER
    )


def market_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter's top three daily factors, which distinguish market-wide moves from isolated jumps."""
    return comovement.compute_market_factors(
        read_input(spark, data_dir, ODS_RATES), *_QUARTER
    )


def currency_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currencies into four clusters by return behaviour, so that each cluster can have its own alert rules."""
    return behaviour.cluster_currencies(
        Warehouse.scratch(spark), read_input(spark, data_dir, ODS_RATES)
    )


def jump_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted jump risk and actual outcome for each rate in the holdout period."""
    rates = read_input(spark, data_dir, ODS_RATES)
    scored, _ = risks.train_jump_risk(
        Warehouse.scratch(spark), rates, defaults.JUMP_HOLDOUT_START
    )
    return scored


def correction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted correction risk and actual outcome for each rate published in the holdout period."""
    change_log = ensure_parallelism(read_input(spark, data_dir, RATE_CHANGES))
    holdout_period = defaults.CORRECTION_HOLDOUT_START, defaults.CORRECTION_HOLDOUT_END
    scored, _ = risks.train_correction_risk(
        Warehouse.scratch(spark), change_log, *holdout_period
    )
    return scored

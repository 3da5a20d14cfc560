"""Named report queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse import schemas
from ratehouse.defaults import (
    AUDIT_TIME,
    BASE_CODE,
    FIRST_DAY,
    LAST_DAY,
    LOOKUP_DAY,
    RUN_DATE,
    SNAPSHOT_TIME,
)
from ratehouse.operators.frames import ensure_parallelism
from ratehouse.plans.mart import get_window_start
from ratehouse.reports import (
    alerts,
    changes,
    checks,
    currencies,
    documents,
    estimates,
    rankings,
    rates,
)
from ratehouse.session import new_scratch_path
from ratehouse.sources.inputs import read_input
from ratehouse.sources.landing import land_documents, read_landed
from ratehouse.views.star import Star

_RATE_LAYERS = (schemas.RAW_RATES, schemas.STG_RATES, schemas.ODS_RATES)
_OTHER_TABLES = (
    schemas.RAW_PAYLOADS,
    schemas.DIM_DATE,
    schemas.DIM_CURRENCY,
    schemas.MART_TOP_RATES,
    schemas.RATE_ALERTS,
)


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, schemas.RATE_DOCUMENTS))


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, schemas.RATE_CHANGES))


def _read_cleansed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, schemas.ODS_RATES)


def _read_tables(
    spark: SparkSession, data_dir: str, *specs: schemas.TableSpec
) -> dict[str, DataFrame]:
    return {spec.name: read_input(spark, data_dir, spec) for spec in specs}


def _count_input_nulls(
    spark: SparkSession, data_dir: str, *specs: schemas.TableSpec
) -> DataFrame:
    return checks.count_nulls(
        {
            spec.name: (read_input(spark, data_dir, spec), spec.required)
            for spec in specs
        }
    )


# Documents


def landed_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each fetch response to a landing directory, then compute document sizes from those files alone."""
    landing_dir = new_scratch_path(spark, "landing")
    land_documents(read_input(spark, data_dir, schemas.RATE_DOCUMENTS), landing_dir)
    return documents.compute_document_sizes(read_landed(spark, landing_dir))


def document_entries_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per entry of each parseable document, flagging invalid entries."""
    return documents.explode_document_entries(_read_fetches(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build refetch requests for the (board, date) pairs that still have no usable document."""
    payloads = read_input(spark, data_dir, schemas.RAW_PAYLOADS)
    return documents.find_days_to_refetch(
        _read_fetches(spark, data_dir), payloads, FIRST_DAY, LAST_DAY
    )


def defaulted_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaulted fields and overwritten duplicate codes per board and month."""
    return documents.count_defaulted_fields(_read_fetches(spark, data_dir))


def archive_reparse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates in the payload archive that are missing or different in the raw table."""
    payloads = ensure_parallelism(read_input(spark, data_dir, schemas.RAW_PAYLOADS))
    return documents.reconcile_archive(
        payloads, read_input(spark, data_dir, schemas.RAW_RATES)
    )


def carried_over_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose date differs from the requested date that their rates are stored under."""
    return documents.find_misdated_documents(_read_fetches(spark, data_dir))


def refetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publisher revisions between consecutive fetches of the same board and date."""
    return documents.diff_successive_fetches(_read_fetches(spark, data_dir))


# Change log


def change_envelopes_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap each valid change log message into a typed change row."""
    return changes.unwrap_envelopes(_read_change_log(spark, data_dir))


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between CDC row images and the staging schema, and when it first appeared."""
    return changes.detect_schema_drift(_read_change_log(spark, data_dir))


def stale_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes delivered out of order, after a newer change to the same rate."""
    return changes.find_stale_replays(_read_change_log(spark, data_dir))


def dual_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes delivered by both CDC feeds or by only one, per commit date."""
    return changes.compare_feed_coverage(_read_change_log(spark, data_dir))


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate's published values with their validity periods."""
    return changes.build_revision_history(_read_change_log(spark, data_dir))


def rates_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the rate table as of the audit time, with each rate's subsequent status."""
    return changes.get_snapshot_as_of(_read_change_log(spark, data_dir), AUDIT_TIME)


def change_churn_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise effective versus no-op changes per currency."""
    return changes.summarise_churn(_read_change_log(spark, data_dir))


def ignored_deletes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that were deleted at the source but still exist in the warehouse."""
    tables = _read_tables(
        spark, data_dir, schemas.ODS_RATES, schemas.FACT_RATES, schemas.DIM_CURRENCY
    )
    return changes.find_unapplied_deletes(
        _read_change_log(spark, data_dir), *tables.values()
    )


def lost_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts, updates and deletes reflected in the source table that no feed delivered."""
    source = read_input(spark, data_dir, schemas.RAW_RATES)
    return changes.find_lost_changes(
        _read_change_log(spark, data_dir), source, SNAPSHOT_TIME
    )


# Estimates


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a source commit and its arrival in the change log."""
    return estimates.estimate_replication_lag(_read_change_log(spark, data_dir))


def approx_distinct_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rate and currency counts in the change log, per month and overall, for sizing merges."""
    return estimates.estimate_distinct_keys(_read_change_log(spark, data_dir))


def approx_busiest_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent currencies: all with at least 0.2 percent of log rows, none with under 0.1 percent."""
    return estimates.estimate_frequent_codes(_read_change_log(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distribution of rate changes to show how rare a jump is."""
    return estimates.estimate_change_quantiles(Star.read(spark, data_dir))


# Checks


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the rate layers and the fact table."""
    return _count_input_nulls(spark, data_dir, *_RATE_LAYERS, schemas.FACT_RATES)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, code) keys in each rate layer and the alert log."""
    return checks.find_duplicate_keys(
        _read_tables(spark, data_dir, *_RATE_LAYERS, schemas.RATE_ALERTS)
    )


def check_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each declared key of the archive, star schema, mart and alert log is unique."""
    specs = (*_OTHER_TABLES, schemas.FACT_RATES)
    return checks.count_key_violations(
        [
            (spec.name, read_input(spark, data_dir, spec), key)
            for spec in specs
            for key in (spec.key, *spec.unique)
        ]
    )


def check_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the archive, dimensions, mart and alert log."""
    return _count_input_nulls(spark, data_dir, *_OTHER_TABLES)


def check_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date dimension keys, months and years that do not match their date, and count the affected facts."""
    star = Star.read(spark, data_dir)
    return checks.find_invalid_date_parts(star.dates, star.facts)


def check_archived_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived payloads that mark a day as complete but loaded no rates."""
    return documents.find_invalid_payloads(
        ensure_parallelism(read_input(spark, data_dir, schemas.RAW_PAYLOADS))
    )


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose date or currency key has no matching dimension row."""
    return checks.find_orphan_facts(Star.read(spark, data_dir))


def check_partition_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates in any layer that fall outside the fact table's accepted range."""
    rate_tables = _read_tables(spark, data_dir, *_RATE_LAYERS)
    fact_tables = _read_tables(spark, data_dir, schemas.FACT_RATES)
    return checks.find_out_of_range_dates(rate_tables, fact_tables)


def fact_resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored dimension keys for each cleansed rate, flagging rows that an inner join would drop."""
    tables = _read_tables(
        spark, data_dir, schemas.ODS_RATES, schemas.DIM_DATE, schemas.DIM_CURRENCY
    )
    return checks.observe_key_resolution(checks.resolve_keys(*tables.values()))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile adjacent layers by day, counting rates that are missing, extra or different downstream."""
    return checks.reconcile_layers(
        *_read_tables(spark, data_dir, *_RATE_LAYERS).values(),
        Star.read(spark, data_dir)
    )


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's latest rate date in every layer."""
    return checks.check_freshness(
        *_read_tables(spark, data_dir, *_RATE_LAYERS).values(),
        Star.read(spark, data_dir),
        RUN_DATE
    )


# Currencies


def currency_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 currency dimension that tracks changes to ids, names and nominals."""
    return currencies.build_attribute_history(_read_cleansed_rates(spark, data_dir))


def outdated_currency_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, names and nominals in the currency dimension that no longer match the latest rates."""
    dimension = read_input(spark, data_dir, schemas.DIM_CURRENCY)
    return currencies.find_outdated_attributes(
        _read_cleansed_rates(spark, data_dir), dimension, RUN_DATE
    )


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that differ only in case, padding or homoglyphs but are treated as separate currencies."""
    return currencies.find_spelling_variants(_read_cleansed_rates(spark, data_dir))


def currency_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that refer to the same currency through any chain of renames and reissued ids."""
    return currencies.resolve_lineages(_read_cleansed_rates(spark, data_dir))


# Rate series


def latest_rates_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's latest rate as of the lookup date, with its age in days."""
    return rates.get_rates_as_of(Star.read(spark, data_dir), LOOKUP_DAY)


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rate per currency and calendar day, forward-filling weekends and gaps."""
    return rates.forward_fill_rates(
        _read_cleansed_rates(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def cross_rates_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each unit rate to the base currency."""
    return rates.compute_cross_rates(_read_cleansed_rates(spark, data_dir), BASE_CODE)


def rate_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing weekdays in each currency's series. Alerts silently compare rates across these gaps."""
    return rates.find_series_gaps(_read_cleansed_rates(spark, data_dir))


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates unchanged for five or more consecutive records, a sign of a stale feed or a currency peg."""
    return rates.find_constant_runs(_read_cleansed_rates(spark, data_dir))


def rolling_rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate's 30-day moving average and volatility, as context for assessing jumps."""
    return rates.compute_rolling_volatility(_read_cleansed_rates(spark, data_dir))


# Rankings


def monthly_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, open, close, low and high rate per currency and month."""
    return rankings.summarise_by_month(Star.read(spark, data_dir))


def top_five_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five currencies by average unit rate for each recent month."""
    return rankings.rank_by_unit_rate(
        _read_cleansed_rates(spark, data_dir), get_window_start(RUN_DATE)
    )


def monthly_rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies that entered, left or moved within the monthly top five."""
    return rankings.find_rank_changes(Star.read(spark, data_dir))


def frozen_mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late corrections would restate the months that the mart no longer refreshes."""
    mart = read_input(spark, data_dir, schemas.MART_TOP_RATES)
    return rankings.detect_mart_drift(
        Star.read(spark, data_dir), mart, get_window_start(RUN_DATE)
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five largest rate increases and five largest decreases."""
    return rankings.get_top_movers(Star.read(spark, data_dir))


# Alerts


def two_way_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find increases and decreases of five percent or more from the previous recorded rate."""
    return alerts.find_rate_jumps(Star.read(spark, data_dir))


def per_unit_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish real rate jumps from those caused or masked by a change of nominal."""
    return alerts.classify_unit_rate_jumps(_read_cleansed_rates(spark, data_dir))


def stored_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored alerts against the current facts, since alerts persist after rates are corrected."""
    return alerts.audit_alerts(
        read_input(spark, data_dir, schemas.RATE_ALERTS), Star.read(spark, data_dir)
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six alert thresholds to help choose one with a manageable alert volume."""
    return alerts.sweep_thresholds(Star.read(spark, data_dir))


def cumulative_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative changes of five percent since the last alert, catching slow drift that daily alerts miss."""
    return alerts.compute_drift_alerts(_read_cleansed_rates(spark, data_dir))

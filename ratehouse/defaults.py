"""Default dates and parameters for the named queries. The underlying jobs take these as arguments."""

from datetime import date, datetime, timezone

from ratehouse.functions.envelopes import DAILY_RATES, SourceTable

RUN_TIME = datetime(2026, 1, 31, 6, tzinfo=timezone.utc)
RUN_DATE = RUN_TIME.date()
FIRST_RUN_DATE = date(2025, 5, 20)

REPLICATED_TABLES = (
    DAILY_RATES,
    SourceTable("raw", "daily_rates_copy"),
    SourceTable("trial", "daily_rates"),
)
TOPIC_PREFIX = "postgres_raw"

# Date range in which every board is expected to have a daily document.
FIRST_DAY = date(2025, 5, 18)
LAST_DAY = date(2026, 1, 30)

SNAPSHOT_TIME = datetime(2026, 1, 19, tzinfo=timezone.utc)
LAST_ALERT_RUN = datetime(2025, 12, 20, 23, tzinfo=timezone.utc)
AUDIT_TIME = datetime(2025, 10, 1, tzinfo=timezone.utc)
LOOKUP_DAY = date(2025, 12, 28)
BASE_CODE = "ZQX"

# The quarter used to fit trends, correlations and market factors.
QUARTER_START = date(2025, 10, 1)
QUARTER_END = date(2025, 12, 31)

JUMP_HOLDOUT_START = date(2025, 11, 1)
CORRECTION_HOLDOUT_START = datetime(2025, 12, 1, tzinfo=timezone.utc)
CORRECTION_HOLDOUT_END = datetime(2026, 1, 18, tzinfo=timezone.utc)

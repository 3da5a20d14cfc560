"""Read-only reports, audits and data quality checks."""

"""Full table loads with database-style constraint enforcement: a single violation rejects that table's load."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from ratehouse.functions.dates import in_fact_range
from ratehouse.functions.sql import all_not_null
from ratehouse.operators.frames import union_by_name, aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.schemas import (
    DIM_CURRENCY,
    DIM_DATE,
    FACT_RATES,
    REFUSED_ROWS,
    TableSpec,
)
from ratehouse.session import (
    checkpoint_and_count,
    write_scratch_table,
    run_concurrently,
)
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_CONSTRAINTS = ("not_null", "unique_key", "foreign_key", "date_range")


@dataclass(frozen=True)
class ValidatedLoadReport:
    """A table's input row count, its violation count per constraint type, and the outcome of the load."""

    table_name: str
    offered: int
    null_rows: int
    repeated_rows: int
    orphan_rows: int
    out_of_range_rows: int
    committed: bool
    rows_after: int


def find_constraint_violations(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame
) -> DataFrame:
    """Return each invalid row as JSON, once per constraint type it violates (named in the `broken` column).

    Keys are counted eagerly in a separate pass, so that full rows are shuffled only if a key has duplicates.
    """
    rows = rows.select(*spec.columns)
    violation_conditions = dict.fromkeys(_CONSTRAINTS, lit(False)) | {
        "not_null": ~expr(all_not_null(spec.required))
    }
    flagged = rows
    for index, key in enumerate((spec.key, *spec.unique)):
        key_counts = aggregate_by(
            rows.where(all_not_null(key)), key, f"count(*) AS copies_{index}"
        )
        duplicate_keys, duplicate_key_count = checkpoint_and_count(
            key_counts.where(f"copies_{index} > 1")
        )
        if duplicate_key_count:
            flagged = join_group_aggregates(flagged, duplicate_keys, key, "left")
            violation_conditions["unique_key"] |= isnotnull(f"copies_{index}")
    if spec is FACT_RATES:
        for column, dimension in (
            ("rate_date_key", DIM_DATE),
            ("currency_key", DIM_CURRENCY),
        ):
            dimension_keys = (
                warehouse[dimension]
                .read()
                .selectExpr(f"{dimension.key[0]} AS {column}", f"true AS has_{column}")
            )
            flagged = flagged.join(dimension_keys, column, "left")
            violation_conditions["foreign_key"] |= isnull(f"has_{column}")
        violation_conditions["date_range"] = ~in_fact_range(col("rate_date_key"))
    violated_constraints = array_compact(
        array(
            *(
                when(condition, constraint)
                for constraint, condition in violation_conditions.items()
            )
        )
    )
    row_json = to_json(
        struct(*spec.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return flagged.select(lit(spec.name), explode(violated_constraints), row_json).toDF(
        *REFUSED_ROWS.columns
    )


def _validate_and_load_table(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame
) -> tuple[ValidatedLoadReport, DataFrame]:
    violations = write_scratch_table(
        find_constraint_violations(warehouse, spec, rows), "offending"
    )
    counts = dict(violations.groupBy("broken").count().collect())
    input_count = (
        rows.count()
        if counts
        else warehouse[spec].replace(rows, known_unique=True).rows
    )
    violation_counts = (counts.get(constraint, 0) for constraint in _CONSTRAINTS)
    return (
        ValidatedLoadReport(
            spec.name,
            input_count,
            *violation_counts,
            not counts,
            warehouse[spec].read().count(),
        ),
        violations,
    )


def validate_and_load(
    warehouse: Warehouse, inputs: Mapping[TableSpec, DataFrame]
) -> list[ValidatedLoadReport]:
    """Overwrite each table with its input rows, or leave it unchanged if any row violates a constraint.

    Not-null and unique constraints apply to all tables. Facts are loaded last, and must also be within their date
    range and reference the dimensions as written. `refused_rows` is overwritten with this run's violations. Inputs
    are read once for validation and again for the write, and must not change in between.
    """
    results = []
    for batch in (
        [spec for spec in inputs if spec is not FACT_RATES],
        [spec for spec in inputs if spec is FACT_RATES],
    ):
        results += run_concurrently(
            *(
                partial(_validate_and_load_table, warehouse, spec, inputs[spec])
                for spec in batch
            )
        )
    reports = [report for report, _ in results]
    if results:
        warehouse[REFUSED_ROWS].replace(
            union_by_name(violations for _, violations in results)
        )
    log.info("Loaded under constraints: %s", reports)
    return reports

"""The named queries, and the plain SQL that states what they return.

A query's SQL is `sql/<name>.sql` beside its code, written for DuckDB over views named like the input tables.
A line `-- uses: a, b` puts the statements of those names in front of it as common table expressions.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratehouse.models import queries as models
from ratehouse.plans import queries as plans
from ratehouse.reports import queries as reports
from ratehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Every query that takes a session and a folder of input tables, by name."""
    return {
        name: function
        for module in (plans, streaming, reports, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def get_sql_statement(name: str) -> str:
    """The self-contained SQL of this name, with everything that it uses."""
    text = _find_sql_files()[name].read_text(encoding="utf-8")
    if not (uses := re.search(r"^-- uses: (.+)$", text, re.MULTILINE)):
        return text
    parts = ",\n".join(
        f"{part} AS (\n{get_sql_statement(part)})" for part in uses[1].split(", ")
    )
    return f"WITH {parts}\nSELECT * FROM (\n{text})\n"


def get_sql_statements() -> dict[str, str]:
    """The statement of each named query that has one."""
    return {
        name: get_sql_statement(name)
        for name in get_named_queries()
        if name in _find_sql_files()
    }

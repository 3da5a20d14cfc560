"""Batch and streaming readers for input tables at `<input_dir>/<name>.parquet`, using explicit schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import TableSpec


def input_path(input_dir: str, spec: TableSpec) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{input_dir}/{spec.name}.parquet"


def read_input(spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(spec.ddl).parquet(input_path(input_dir, spec))


def stream_input(
    spark: SparkSession, input_dir: str, spec: TableSpec, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an input table's files as they arrive, limiting each micro-batch to about `batch_bytes` if set."""
    reader = spark.readStream.schema(spec.ddl)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source requires a literal path to be a directory, but a glob can also match a single file.
    return reader.parquet(f"{escape_glob(input_dir)}/{{{spec.name}.parquet}}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))

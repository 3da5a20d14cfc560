"""Flat token files: concatenated little-endian token ids, with a separator after each document and no index.

To count tokens per document, tasks scan fixed-size file blocks for the separator. A prefix scan over each block's
separator count and last separator offset then gives the number of documents that end before each block, and where
the last one ends. This lets a document span any number of blocks and lets all executors read one large file in
parallel.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from ratehouse.llm.arrays import to_list_array
from ratehouse.llm.memory import with_memory_release
from ratehouse.llm.tokenizer import Encoder
from ratehouse.llm.words import text_chunks, sanitize_text
from ratehouse.operators.frames import aggregate_by
from ratehouse.session import write_scratch_table, get_parallelism
from ratehouse.sources.files import HadoopFolder

_ID_DTYPES = {2: "<u2", 4: "<u4"}
_BLOCK_SCHEMA = "path string, block bigint, file_tokens bigint, is_last boolean"


def id_bytes_for(encoder: Encoder) -> int:
    """Return the number of bytes per token id in files written with this encoder."""
    return 2 if encoder.id_count <= 1 << 16 else 4


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    uri = f"file:{path}" if path.startswith("/") else path.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _write_file(
    folder: str, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, root), filename, docs_written = (
        _resolve_filesystem(folder),
        f"{uuid.uuid4().hex}.bin",
        0,
    )
    fs.create_dir(root)
    # Write to a dot-prefixed file, which listings skip, so a failed task never exposes partial output.
    with fs.open_output_stream(f"{root}/.{filename}") as file:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                ids, counts = encoder.encode(batch["text"][chunk])
                if np.count_nonzero(ids == encoder.end_id) != len(counts):
                    raise ValueError(
                        f"Id {encoder.end_id} occurs inside a text and cannot separate documents."
                    )
                file.write(ids.astype(_ID_DTYPES[id_bytes_for(encoder)]).tobytes())
            paths, doc_indices = pa.repeat(
                f"{folder}/{filename}", len(batch)
            ), docs_written + np.arange(len(batch))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "path": paths, "document": doc_indices}
            )
            docs_written += len(batch)
    fs.move(f"{root}/.{filename}", f"{root}/{filename}")


def write_token_files(docs: DataFrame, encoder: Encoder, folder: str) -> DataFrame:
    """Write one new token file per task and return each row's `doc_id`, `path` and `document` index in that file.

    The result only references files from committed task attempts; a retried task may leave an orphaned file.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    write_partition = with_memory_release(
        _write_file, HadoopFolder(docs.sparkSession, folder).path, encoder
    )
    return write_scratch_table(
        texts.mapInArrow(
            write_partition, "doc_id bigint, path string, document bigint"
        ),
        "token-files",
    )


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `path` and `length` in bytes of matching files. A missing folder yields no rows."""
    if not HadoopFolder(spark, folder).has("."):
        return spark.createDataFrame([], "path string, length bigint")
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    return files.select("path", "length")


def _find_separators(
    separator: int, id_bytes: int, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            (fs, path), start = (
                _resolve_filesystem(block["path"]),
                block["block"] * block_tokens,
            )
            with fs.open_input_file(path) as file:
                data = file.read_at(
                    min(block_tokens, block["file_tokens"] - start) * id_bytes,
                    start * id_bytes,
                )
            offsets = start + np.flatnonzero(
                np.frombuffer(data, _ID_DTYPES[id_bytes]) == separator
            )
            yield batch.slice(row_idx, 1).append_column(
                "separators", to_list_array(offsets, np.array([0, len(offsets)]))
            )


def count_tokens(
    files: DataFrame, separator: int, id_bytes: int = 2, block_tokens: int = 1 << 22
) -> DataFrame:
    """Count tokens per document in `files`, given by `path` and `length` on a file system that PyArrow supports.

    Returns one row per document with `path`, `document` (zero-based index in the file), `start` (token offset in
    the file), `n_tokens` (excluding the separator) and `terminated`. Consecutive separators produce a document with
    0 tokens. Tokens after the last separator form an unterminated document, and trailing bytes shorter than one id
    are ignored. Empty files and rows with nulls are skipped, and duplicate paths are read once.
    """
    if id_bytes not in _ID_DTYPES:
        raise ValueError("Ids take 2 or 4 bytes.")
    blocks = (
        aggregate_by(files, ["path"], f"max(length) div {id_bytes} AS file_tokens")
        .where("path IS NOT NULL AND file_tokens > 0")
        .selectExpr(
            "path",
            f"explode(sequence(0L, (file_tokens - 1) div {block_tokens})) AS block",
            "file_tokens",
        )
        .selectExpr("*", f"(block + 1) * {block_tokens} >= file_tokens AS is_last")
        .repartition(get_parallelism(files.sparkSession), "path", "block")
    )
    scan_blocks = with_memory_release(
        _find_separators, separator, id_bytes, block_tokens
    )
    block_separators = write_scratch_table(
        blocks.mapInArrow(scan_blocks, f"{_BLOCK_SCHEMA}, separators array<bigint>"),
        "separators",
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = block_separators.selectExpr(
        "path",
        "block",
        "size(separators) AS ended",
        "array_max(separators) AS last_end",
    )
    prefix_stats = block_stats.select(
        "path",
        "block",
        coalesce(F.sum("ended").over(preceding_window), lit(0)).alias("ended_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias(
            "previous_end"
        ),
    )
    return (
        block_separators.join(prefix_stats, ["path", "block"])
        .withColumn(
            "ends",
            expr("if(is_last, array_append(separators, file_tokens), separators)"),
        )
        .withColumn(
            "previous_ends",
            expr("slice(array_prepend(ends, previous_end), 1, size(ends))"),
        )
        .selectExpr(
            "path",
            "file_tokens",
            "ended_before",
            "posexplode(arrays_zip(previous_ends, ends)) AS (n, span)",
        )
        .selectExpr(
            "path",
            "ended_before + n AS document",
            "span.previous_ends + 1 AS start",
            "span.ends - span.previous_ends - 1 AS n_tokens",
            "span.ends < file_tokens AS terminated",
        )
        .where("terminated OR n_tokens > 0")
    )

"""Landing zone I/O: one XML file per fetch, containing the raw payload, with fetch metadata in the file name.

Files are stored under `<month>/<board bucket>/` to bound the files per directory as the number of boards grows.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ratehouse.session import get_parallelism
from ratehouse.sources.files import HadoopFolder

_BOARDS_PER_FOLDER = 1000
# Spark assumes a 4 MB open cost per file when planning splits, which creates tiny tasks for files of a few kB.
_SPLITS_PER_TASK = 100
_FILE_NAME_PATTERN = (
    r"([0-9-]+)_board(-?[0-9]+)_fetch(-?[0-9]+)_at(-?[0-9]+)_status([0-9]+)\.xml$"
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )
    for batch in batches:
        subfolders, names, payloads = (column.to_pylist() for column in batch.columns)
        for subfolder in set(subfolders):
            fs.create_dir(f"{root}/{subfolder}")
        for subfolder, name, payload in zip(subfolders, names, payloads):
            # Readers ignore dot-prefixed files, so a failed task never exposes a partially written document.
            temp_path = f"{root}/{subfolder}/.{name}"
            with fs.open_output_stream(temp_path) as file:
                file.write(payload)
            fs.move(temp_path, f"{root}/{subfolder}/{name}")
        yield pa.record_batch({"files": [batch.num_rows]})


def land_documents(fetches_df: DataFrame, folder: str) -> int:
    """Write one file per distinct fetch with a 2xx status and a non-empty payload, and return the file count."""
    successful_df = fetches_df.where(
        "http_status BETWEEN 200 AND 299 AND length(payload) > 0"
    ).dropDuplicates(["fetch_id"])
    files_df = successful_df.selectExpr(
        f"concat(date_format(rate_date, 'yyyy-MM'), '/', board_id div {_BOARDS_PER_FOLDER}) AS subfolder",
        """format_string('%s_board%d_fetch%d_at%d_status%d.xml',
            string(rate_date), board_id, fetch_id, unix_micros(fetched_at), http_status) AS name""",
        "payload",
    )
    counts_df = files_df.mapInArrow(
        partial(_write_files, HadoopFolder(fetches_df.sparkSession, folder).path),
        "files bigint",
    )
    return counts_df.selectExpr("nvl(sum(files), 0)").first()[0]


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing directory as fetch records, in the schema that downstream jobs expect."""
    if HadoopFolder(spark, folder).has("."):
        reader = spark.read.format("binaryFile").schema(_FILE_SCHEMA)
        files_df = reader.options(
            recursiveFileLookup=True, pathGlobFilter="*.xml"
        ).load(folder)
        files_df = files_df.coalesce(
            max(
                files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
                get_parallelism(spark),
            )
        )
    else:
        files_df = spark.createDataFrame([], _FILE_SCHEMA)
    date_sql, board_id_sql, fetch_id_sql, micros_sql, status_sql = (
        f"regexp_extract(path, r'{_FILE_NAME_PATTERN}', {group})"
        for group in range(1, 6)
    )
    return files_df.where(f"path RLIKE r'{_FILE_NAME_PATTERN}'").selectExpr(
        f"bigint({fetch_id_sql}) AS fetch_id",
        f"bigint({board_id_sql}) AS board_id",
        f"date({date_sql}) AS rate_date",
        f"timestamp_micros(bigint({micros_sql})) AS fetched_at",
        f"int({status_sql}) AS http_status",
        "content AS payload",
    )

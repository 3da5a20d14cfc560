"""Parquet-backed tables with atomic commits.

Each write goes to a new directory under `data/`. A numbered manifest under `_commits/` then lists the table's
directories by month partition. If a write fails before its manifest exists, the table is unchanged. Unaffected
partitions keep their files, and no file is ever overwritten or deleted. Concurrent writers are not supported.

Batch jobs upsert, which rewrites the affected partitions (copy-on-write). Streaming jobs append to versioned
tables (merge-on-read, see `TableSpec`), so each micro-batch writes only its own rows; `compact` merges the
versions as a separate maintenance step.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_list, expr, lit, pmod, xxhash64

from ratehouse.functions.sql import all_not_null, struct_of
from ratehouse.operators import merge
from ratehouse.schemas import TableSpec
from ratehouse.session import checkpoint, write_scratch_table, get_parallelism
from ratehouse.sources.files import HadoopFolder
from ratehouse.sources.inputs import escape_glob

MONTH_KEY = "month_key"
_UNPARTITIONED = "all"
_KEY_VIOLATION_MESSAGE = "was offered a null or repeated key:"

CommitMetadata = Mapping[str, int | str | bool | Column]


class SchemaMismatch(ValueError):
    """Raised when a stored table or incoming rows do not match the declared schema."""


class KeyViolation(ValueError):
    """Raised when incoming rows contain a null key column or duplicate keys."""


@dataclass(frozen=True)
class AppendStream:
    """Streaming source for a table's appends, driven by the `commits` that list the new directories.

    Reading the commit log rather than the data files skips uncommitted output and files rewritten by compaction.
    """

    commits: DataFrame
    root: str
    spec: TableSpec
    batch_bytes: int | None

    def rows_of(self, commits_df: DataFrame) -> Iterator[DataFrame]:
        """Return the rows appended by a batch of commits, in chunks of about `batch_bytes`."""
        spark = commits_df.sparkSession
        paths = [
            f"{self.root}/{folder}"
            for commit in sorted(commits_df.collect())
            for folder in commit.appended or ()
        ]
        chunks = [paths] if paths else []
        if paths and self.batch_bytes:
            files_df = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(paths)
            )
            chunk_id_sql = f"(sum(length) OVER (ORDER BY modificationTime, path) - length) div {self.batch_bytes} AS portion"
            chunks_df = (
                files_df.selectExpr("path", chunk_id_sql)
                .groupBy("portion")
                .agg(collect_list("path"))
            )
            chunks = (
                file_paths
                for _, file_paths in chunks_df.orderBy("portion").toLocalIterator()
            )
        return (spark.read.schema(self.spec.ddl).parquet(*chunk) for chunk in chunks)


@dataclass(frozen=True)
class WriteResult:
    """Inserted and updated row counts for a write, and the month partitions (yyyymm) of its input."""

    inserted: int
    updated: int
    months: tuple[int, ...]

    @property
    def rows(self) -> int:
        return self.inserted + self.updated


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: str
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)
    appended: list[str] = field(default_factory=list)
    row_count: int | None = None


def _commit_path(commit_number: int) -> str:
    return f"_commits/{commit_number:012d}.json"


@contextmanager
def _translate_key_errors() -> Iterator[None]:
    try:
        yield
    except SparkRuntimeException as error:
        if _KEY_VIOLATION_MESSAGE in (
            message := (error.getMessageParameters() or {}).get("errorMessage", "")
        ):
            raise KeyViolation(message) from None
        raise


class Table:
    """A table stored under `root`. Before its first write, it reads from the Parquet files at `seed`, if given.

    Writes can commit metadata (`marks`), such as a job's high-water mark, atomically with the data. A value passed
    as an aggregate Column is computed during the write. A write fails before committing if the incoming rows have
    null or duplicate keys; existing rows are not revalidated.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, seed: str | None = None
    ):
        self.spark, self.spec = spark, spec
        self._folder = HadoopFolder(spark, root)
        self._seed = seed
        self._commit = _Commit(0, spec.ddl)
        file_names = self._folder.names_in("_commits")
        if commit_numbers := [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]:
            self._load(max(commit_numbers))

    @property
    def marks(self) -> CommitMetadata:
        return self._latest().marks

    @property
    def is_seed(self) -> bool:
        """Whether the table still reads from its seed data. The first write copies it into the table's layout."""
        return self._seed is not None and self._latest().number == 0

    @property
    def is_empty(self) -> bool:
        """Whether the table is known to be empty from metadata alone."""
        return not self.is_seed and not self._latest().folders

    @property
    def known_count(self) -> int | None:
        """Row count recorded in the latest commit, or None if counting requires a scan."""
        return 0 if self.is_empty else self._latest().row_count

    def count(self) -> int:
        """Return the row count from commit metadata, falling back to a table scan."""
        known_count = self.known_count
        return self.read().count() if known_count is None else known_count

    def months(self) -> tuple[int, ...]:
        """Return the non-empty month partitions (yyyymm) of a partitioned table."""
        return (
            self._months_of(self.read())
            if self.is_seed
            else tuple(sorted(map(int, self._latest().folders)))
        )

    def read(
        self, months: Collection[int] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to `months`. Later writes do not affect the result.

        `matching` contains a subset of the key columns and filters the table by semi join before deduplication.
        """
        partitions = [
            folders
            for month, folders in self._latest().folders.items()
            if months is None or int(month) in months
        ]
        reader = self.spark.read.schema(self.spec.ddl)
        if self.is_seed:
            df = reader.parquet(self._seed).where(
                "true" if months is None else self.spec.in_months(months)
            )
        elif partitions:
            df = reader.parquet(
                *(
                    f"{self._folder.path}/{folder}"
                    for folders in partitions
                    for folder in folders
                )
            )
        else:
            null_columns = (
                f"cast(NULL AS {sql_type}) AS {name}"
                for name, sql_type in self.spec.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(
                *self.spec.columns
            )
        if not self.spec.newest_by:
            return df
        # Keys are unique within a write, so deduplication is only needed if a partition has multiple directories.
        if any(len(folders) > 1 for folders in partitions):
            df = merge.last_per_key(
                df, self.spec.key, self.spec.newest_by, self.spec.earliest
            )
        return df.select(*self.spec.columns).where(self.spec.live_if)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the existing rows that could share a key with `rows`, pruning partitions if possible."""
        return self.read(self._months_of(rows) if self._has_partitions() else None)

    def stream(self, batch_bytes: int | None = None) -> AppendStream:
        """Return a streaming source that emits each committed append once."""
        reader = self.spark.readStream.schema(
            "number bigint, appended array<string>"
        ).option("multiLine", True)
        commits_df = reader.json(f"{escape_glob(self._folder.path)}/_commits/*.json")
        return AppendStream(commits_df, self._folder.path, self.spec, batch_bytes)

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories, which can be vacuumed once all streaming readers have caught up."""
        referenced = {
            folder.split("/")[1]
            for folders in self._latest().folders.values()
            for folder in folders
        }
        return [
            f"{self._folder.path}/data/{name}"
            for name in self._folder.names_in("data")
            if name not in referenced
        ]

    def replace(
        self,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
        known_unique: bool = False,
    ) -> WriteResult:
        """Overwrite the entire table with `rows`.

        Pass `known_unique` if key uniqueness is already verified, to skip the duplicate check and its shuffle.
        """
        return self._write(self._declared(rows, known_unique), {}, metadata)

    def replace_months(self, rows: DataFrame, months: Collection[int]) -> WriteResult:
        """Drop the given month partitions, including those with no incoming rows, and insert `rows`."""
        return self._write(
            self._with_seed(rows, without=months),
            self._folders(without=months),
            drops_rows=True,
        )

    def append(
        self, rows: DataFrame, metadata: CommitMetadata | None = None
    ) -> WriteResult:
        """Append rows. In a versioned table, rows with existing keys are added as new versions."""
        return self._write(
            self._with_seed(rows), self._folders(), metadata, is_append=True
        )

    def revise(self, rows: DataFrame) -> WriteResult:
        """Append rows with a `revision` higher than that of any existing row."""
        return self.append(
            rows.withColumn("revision", lit(self._latest().number + 1).cast("bigint"))
        )

    def upsert(
        self, rows: DataFrame, metadata: CommitMetadata | None = None
    ) -> WriteResult:
        """Upsert rows with unique keys using `merge.upsert`. Only the affected partitions are read and rewritten."""
        with _translate_key_errors():
            rows, months = self._with_months(self._declared(rows))
        if not self.is_empty:
            rows = merge.upsert(self.read(months), rows, self.spec.key)
        return self._write(
            rows, {} if months is None else self._folders(without=months), metadata
        )

    def insert_absent(
        self, rows: DataFrame, among: str = "true", look_up_by: Sequence[str] = ()
    ) -> WriteResult:
        """Append rows that do not already exist, matching on the key, or on all columns if there is no key.

        Existing rows are only shuffled and compared if they satisfy the predicate `among` and match an incoming
        row on the `look_up_by` columns (the key by default).
        """
        if self.is_empty:
            return self.append(rows)
        rows = write_scratch_table(rows.select(*self.spec.columns), "offered")
        months = self._months_of(rows) if self._has_partitions() else None
        existing_df = self.read(
            months, rows.select(*look_up_by or self.spec.key)
        ).where(among)
        result = self.append(
            merge.anti_join(rows, existing_df, self.spec.key or rows.columns)
        )
        return result if months is None else replace(result, months=months)

    def compact(self, max_folders: int = 32) -> None:
        """Compact each partition with more than `max_folders` directories into one, dropping superseded versions."""
        fragmented_months = [
            month
            for month, folders in self._latest().folders.items()
            if len(folders) > max_folders
        ]
        if fragmented_months:
            df = self.read(
                set(map(int, fragmented_months)) if self.spec.month else None
            )
            self._write(
                df.withColumn(merge.MERGE_ACTION, lit("kept")),
                self._folders(without=fragmented_months),
            )

    def _load(self, commit_number: int) -> None:
        commit = _Commit(**self._folder.read_json(_commit_path(commit_number)))
        if commit.schema != self.spec.ddl:
            raise SchemaMismatch(
                f"{self._folder.path} holds ({commit.schema}), not ({self.spec.ddl})."
            )
        self._commit = commit

    def _latest(self) -> _Commit:
        while self._folder.has(_commit_path(self._commit.number + 1)):
            self._load(self._commit.number + 1)
        return self._commit

    def _folders(self, without: Collection[int | str] = ()) -> dict[str, list[str]]:
        excluded_months = set(map(str, without))
        return {
            month: folders
            for month, folders in self._latest().folders.items()
            if month not in excluded_months
        }

    def _declared(self, rows: DataFrame, known_unique: bool = False) -> DataFrame:
        actual_types = dict(rows.dtypes)
        if invalid_columns := [
            name
            for name, sql_type in self.spec.columns.items()
            if actual_types.get(name) != sql_type
        ]:
            raise SchemaMismatch(
                f"{self.spec.name} needs ({self.spec.ddl}); missing or mistyped: {invalid_columns}."
            )
        if key := self.spec.key:
            # Incoming rows are usually aggregated or joined on the key anyway, so this window adds no extra shuffle.
            is_duplicate_sql = f"lag(true, 1, false) OVER (PARTITION BY {', '.join(key)} ORDER BY {key[0]}) AS repeats"
            raise_error_sql = f"raise_error(concat('{self.spec.name} {_KEY_VIOLATION_MESSAGE} ', string({struct_of(key)})))"
            rows = rows.selectExpr(
                *self.spec.columns,
                "false AS repeats" if known_unique else is_duplicate_sql,
            )
            rows = rows.where(
                f"if(repeats OR NOT {all_not_null(key)}, {raise_error_sql}, true)"
            )
        return rows.selectExpr(
            *self.spec.columns, f"'inserted' AS {merge.MERGE_ACTION}"
        )

    def _with_seed(self, rows: DataFrame, without: Collection[int] = ()) -> DataFrame:
        rows = self._declared(rows)
        if not self.is_seed:
            return rows
        seed_df = self.read().where(f"NOT {self.spec.in_months(without)}")
        return rows.union(seed_df.selectExpr("*", f"'kept' AS {merge.MERGE_ACTION}"))

    def _has_partitions(self) -> bool:
        return bool(self.spec.month and self._latest().folders)

    def _with_months(self, rows: DataFrame) -> tuple[DataFrame, tuple[int, ...] | None]:
        """Return the checkpointed rows and their months, or `(rows, None)` if there are no partitions to prune."""
        if not self._has_partitions():
            return rows, None
        rows = checkpoint(rows)
        return rows, self._months_of(rows)

    def _months_of(self, rows: DataFrame) -> tuple[int, ...]:
        return tuple(
            sorted(
                month
                for (month,) in rows.selectExpr(self.spec.month).distinct().collect()
            )
        )

    def _count_after(
        self, action_counts: Mapping[str, int], retains_folders: bool, drops_rows: bool
    ) -> int | None:
        """Return the row count after a write, or None if dropped, superseded or filtered rows make it unknown."""
        if self.spec.live_if != "true":
            return None
        if not retains_folders:
            return sum(action_counts.values())
        if drops_rows or self.spec.newest_by or self.known_count is None:
            return None
        return self.known_count + action_counts["inserted"]

    def _write(
        self,
        rows: DataFrame,
        retained_folders: dict[str, list[str]],
        metadata: CommitMetadata | None = None,
        is_append: bool = False,
        drops_rows: bool = False,
    ) -> WriteResult:
        """Write rows to a new data directory, then commit it together with `retained_folders`."""
        base_commit = self._latest()
        folder = f"data/{uuid.uuid4().hex}"
        metadata = {**base_commit.marks, **(metadata or {})}
        aggregates = {
            name: value for name, value in metadata.items() if isinstance(value, Column)
        }
        with _translate_key_errors():
            metrics = self._save(rows, folder, aggregates)
        action_counts = {action: metrics[action] for action in merge.MERGE_ACTIONS}
        metadata |= {name: metrics[name] for name in aggregates}
        if self.spec.month:
            partition_names = [
                name
                for name in self._folder.names_in(folder)
                if name.startswith(f"{MONTH_KEY}=")
            ]
            new_folders = {
                name.removeprefix(f"{MONTH_KEY}="): f"{folder}/{name}"
                for name in partition_names
            }
        else:
            new_folders = (
                {_UNPARTITIONED: folder} if any(action_counts.values()) else {}
            )

        folders = retained_folders | {
            month: [*retained_folders.get(month, []), path]
            for month, path in new_folders.items()
        }
        appended_folders = list(new_folders.values()) if is_append else []
        row_count = self._count_after(action_counts, bool(retained_folders), drops_rows)
        commit = _Commit(
            base_commit.number + 1,
            base_commit.schema,
            folders,
            metadata,
            appended_folders,
            row_count,
        )
        self._folder.create_json(_commit_path(commit.number), asdict(commit))
        self._commit = commit
        months = tuple(sorted(map(int, new_folders))) if self.spec.month else ()
        return WriteResult(action_counts["inserted"], action_counts["updated"], months)

    def _save(
        self, rows: DataFrame, folder: str, aggregates: Mapping[str, Column]
    ) -> dict:
        """Write rows in the table's layout and return row counts per merge action plus the values of `aggregates`."""
        spec = self.spec
        partition_columns = [MONTH_KEY] if self.spec.month else []
        if spec.month:
            rows = rows.withColumn(MONTH_KEY, expr(spec.month))
        # Both branches split large months across tasks and keep each task from writing a small file to every month.
        if spec.cluster_by:
            rows = rows.repartition(
                *partition_columns,
                pmod(xxhash64(*spec.cluster_by), lit(get_parallelism(self.spark))),
            )
        elif spec.month:
            rows = rows.hint("rebalance", MONTH_KEY)
        # Observe metrics in the write stage so that they stay accurate when upstream stages are recomputed.
        observation = Observation()
        count_exprs = (
            expr(f"count_if({merge.MERGE_ACTION} = '{action}') AS {action}")
            for action in merge.MERGE_ACTIONS
        )
        aggregate_exprs = (
            aggregate.alias(name) for name, aggregate in aggregates.items()
        )
        rows = rows.observe(observation, *count_exprs, *aggregate_exprs).drop(
            merge.MERGE_ACTION
        )
        if spec.cluster_by:
            rows = rows.sortWithinPartitions(
                *partition_columns, *spec.cluster_by, *spec.key
            )
        rows.write.partitionBy(partition_columns).parquet(
            f"{self._folder.path}/{folder}"
        )
        return observation.get

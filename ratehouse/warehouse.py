"""A warehouse is a directory that holds tables, stream checkpoints and trained models."""

import threading
from collections.abc import Iterable

from pyspark.sql import SparkSession

from ratehouse.operators.frames import union_by_name
from ratehouse.schemas import TableSpec
from ratehouse.session import new_scratch_path
from ratehouse.sources.inputs import input_path
from ratehouse.sources.table import Table


class Warehouse:
    """The tables under `root`, looked up by their spec: `warehouse[ODS_RATES].read()`.

    Tables in `seeded_specs` are initialised from the input tables of the same name in `seed_dir`, which are
    never modified. All other tables start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        seeded_specs: Iterable[TableSpec] = (),
    ):
        self.spark, self.root = spark, root
        self._seeds = {spec: input_path(seed_dir, spec) for spec in seeded_specs}
        self._tables: dict[TableSpec, Table] = {}
        self._opening = threading.Lock()

    @classmethod
    def scratch(
        cls, spark: SparkSession, seed_dir: str | None = None, *seeded_specs: TableSpec
    ) -> "Warehouse":
        """Create a warehouse in the cluster's shared directory, for a run that must not modify its inputs."""
        return cls(spark, new_scratch_path(spark, "warehouse"), seed_dir, seeded_specs)

    def __getitem__(self, spec: TableSpec) -> Table:
        with self._opening:
            if spec not in self._tables:
                self._tables[spec] = Table(
                    self.spark, f"{self.root}/{spec.name}", spec, self._seeds.get(spec)
                )
            return self._tables[spec]

    def row_counts(self, *specs: TableSpec) -> dict[str, int]:
        """Return row counts by table name. Counts missing from commit metadata are computed in one Spark job."""
        counts = {spec.name: self[spec].known_count for spec in specs}
        if uncounted_specs := [spec for spec in specs if counts[spec.name] is None]:
            names_df = union_by_name(
                self[spec].read().selectExpr(f"'{spec.name}' AS name")
                for spec in uncounted_specs
            )
            counts |= {spec.name: 0 for spec in uncounted_specs} | dict(
                names_df.groupBy("name").count().collect()
            )
        return counts

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.root}/_checkpoints/{stream_name}"

    @property
    def model_folder(self) -> str:
        return f"{self.root}/models"

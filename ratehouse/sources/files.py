"""Metadata file I/O and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. All `name` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark.sparkContext._jvm
        self._new_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(self._new_path(path)).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} exists already.")

"""A table kept as what each batch added to it, merged when it is read.

A batch writes only its own rows, into a folder of its own. A snapshot holds the merged rows of
all batches up to one of them, so that readers need not merge the whole history. Nothing is
overwritten or removed: an attempt that was cut short lacks Spark's success mark and is ignored,
and a batch that was written twice counts once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_FOLDER = re.compile(r"^(batch|snapshot)-(\d{12})-[0-9a-f]{32}$")


class BatchLog:
    """Batches and snapshots of rows of one ``schema`` in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _folders(self, kind: str) -> dict[int, str]:
        """The complete folder of each number; of several attempts, always the same one."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, str] = {}
        for name in sorted(status.getPath().getName() for status in fs.listStatus(root)) if fs.exists(root) else ():
            parts = _FOLDER.match(name)
            if parts and parts[1] == kind and int(parts[2]) not in found:
                if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/_SUCCESS")):
                    found[int(parts[2])] = f"{self.path}/{name}"
        return found

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        rows.write.parquet(f"{self.path}/{kind}-{number:012d}-{uuid.uuid4().hex}")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Adds the rows of a batch; without a number it comes after all others.

        A stream passes its batch numbers, so that a batch it repeats after a failure counts once.
        """
        if batch is None:
            batch = max([*self._folders("batch"), *self._folders("snapshot"), -1]) + 1
        self._write(rows, "batch", batch)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest snapshot and all later batches, or only what batches before number ``before`` added."""
        snapshots, batches = self._folders("snapshot"), self._folders("batch")
        if before is not None:
            snapshots = {n: f for n, f in snapshots.items() if n < before}
            batches = {n: f for n, f in batches.items() if n < before}
        last = max(snapshots, default=-1)
        merged = [snapshots[last]] if snapshots else []
        return self._read(merged + [folder for n, folder in sorted(batches.items()) if n > last])

    def numbers(self) -> list[int]:
        """The numbers of all batches, in order."""
        return sorted(self._folders("batch"))

    def read_batch(self, batch: int) -> DataFrame:
        """The rows that one batch added."""
        return self._read([self._folders("batch")[batch]])

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Writes a snapshot of ``merge`` over all rows; merging merged rows again must change nothing."""
        batches = self._folders("batch")
        if batches and max(batches) > max(self._folders("snapshot"), default=-1):
            self._write(merge(self.read(before=max(batches) + 1)), "snapshot", max(batches))

"""Tables updated in place by merging, stored as versioned Parquet snapshots.

A table is a folder of versions ``v=000001``, ``v=000002`` ...; each holds
``data/`` (the rows) and ``batches/`` (the ids of every batch merged so
far). A version counts only once its ``batches/_SUCCESS`` marker exists, so
a merge that dies midway leaves the previous version current. Readers always
see one complete version; a rerun of an applied batch is skipped.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recordflow.session import full_path
from recordflow.sources.folders import open_folder

VERSION = re.compile("v=[0-9]+")


class SnapshotTable:
    """A merge-updated table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -------------------------------------------------------------- listing
    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        store, base = open_folder(full_path(self.path))
        found = [i.path for i in store.get_file_info(FileSelector(base, allow_not_found=True)) if VERSION.fullmatch(i.base_name)]
        marks = store.get_file_info([f"{path}/batches/_SUCCESS" for path in found]) if found else []
        return sorted(int(path.rpartition("=")[2]) for path, mark in zip(found, marks) if mark.is_file)

    def _dir(self, version: int) -> str:
        return posixpath.join(self.path, f"v={version:06d}")

    # ---------------------------------------------------------------- reads
    def read(self) -> DataFrame | None:
        """The current rows, or None for a table never written."""
        v = self.versions()
        return self.spark.read.parquet(self._dir(v[-1]) + "/data") if v else None

    def applied_batches(self) -> set[str]:
        v = self.versions()
        if not v:
            return set()
        return {r["batch"] for r in self.spark.read.schema("batch string").json(self._dir(v[-1]) + "/batches").collect() if r["batch"]}

    # --------------------------------------------------------------- writes
    def merge(
        self,
        batch_id: str | None,
        updates: DataFrame,
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> bool:
        """Apply ``updates`` once: new rows = ``combine(current, updates)``.

        Returns False (and changes nothing) when ``batch_id`` was applied.
        Without a batch id the updates are always applied, for merges that
        give the same rows however often they run.
        """
        applied = self.applied_batches()
        if batch_id in applied:
            return False
        current = self.read()
        versions = self.versions()
        target = self._dir((versions[-1] if versions else 0) + 1)
        combine(current, updates).write.mode("overwrite").parquet(target + "/data")
        self._write_batches(target, applied | ({batch_id} if batch_id else set()))
        return True

    def _write_batches(self, target: str, batches: Iterable[str]) -> None:
        schema = T.StructType([T.StructField("batch", T.StringType())])
        rows = [(b,) for b in sorted(batches)] or [(None,)]
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").json(target + "/batches")

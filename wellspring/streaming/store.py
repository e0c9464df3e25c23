"""A stored table kept as numbered versions with a commit ledger.

Each version is a complete folder ``v=<n>/<attempt>``; a version counts only
once its marker ``_committed/<n>-<attempt>`` exists, and readers take the
highest committed version.  Nothing is overwritten: a retried batch whose
version is already committed keeps the committed data, a stopped attempt
leaves a folder no marker points to, and publishing a table again adds a newer
version that readers then see.  Upserts read the latest version below ``n`` as
their base, and delete superseded versions that the same run has written.

This suits tables that change batch by batch.  A table that is written whole
belongs into a plain folder (``sources.sinks.replace_table``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wellspring.session import _hadoop_path, remove_stage


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 fmt: str = "parquet", keys: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.keys = tuple(keys)
        self.written: list[tuple[int, str]] = []  # versions of this run, with their folders

    def _markers(self) -> dict[int, str]:
        path, fs = _hadoop_path(self.spark, f"{self.root}/_committed")
        if not fs.exists(path):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(path):
            version, _, attempt = status.getPath().getName().partition("-")
            v = int(version)
            if v not in found or attempt < found[v]:
                found[v] = attempt
        return found

    def _data(self, version: int, attempt: str) -> str:
        return f"{self.root}/v={version:012d}/{attempt}"

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return sorted(self._markers())

    def latest(self, below: int | None = None) -> int | None:
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def is_committed(self, version: int) -> bool:
        return version in self._markers()

    def _load(self, path: str) -> DataFrame:
        from wellspring.sources import sinks

        if self.fmt == "csv":
            return sinks.read_csv_table(self.spark, path, self.schema)
        return self.spark.read.parquet(path)

    def path(self, version: int | None = None) -> str | None:
        markers = self._markers()
        v = max(markers) if version is None and markers else version
        return None if v is None or v not in markers else self._data(v, markers[v])

    def read(self, version: int | None = None) -> DataFrame | None:
        path = self.path(version)
        if path is None:
            if self.schema is None:
                return None
            return self.spark.createDataFrame([], self.schema)
        return self._load(path)

    def read_all(self, below: int | None = None) -> DataFrame | None:
        """The union of every committed version below ``below`` (for tables of per-batch parts)."""
        markers = self._markers()
        paths = [self._data(v, a) for v, a in sorted(markers.items()) if below is None or v < below]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as version ``version`` and mark it committed; returns the stored table.

        A version already committed is kept as it is.
        """
        if self.is_committed(version):
            return self.read(version)
        from wellspring.sources import sinks

        attempt = uuid.uuid4().hex
        target = self._data(version, attempt)
        if self.fmt == "csv":
            sinks.write_csv_table(df, target, self.keys)
        else:
            sinks.write_parquet_table(df, target, self.keys)
        marker, fs = _hadoop_path(self.spark, f"{self.root}/_committed/{version:012d}-{attempt}")
        fs.create(marker, False).close()
        self.written.append((version, target))
        return self.read(version)

    def publish(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version, superseding the current one."""
        return self.commit(df, (self.latest() or 0) + 1)

    def base(self, version: int) -> DataFrame | None:
        """The table as it stood before ``version``."""
        v = self.latest(below=version)
        return None if v is None else self.read(v)

    def upsert(self, updates: DataFrame, keys: Sequence[str], version: int,
               deletes: DataFrame | None = None) -> DataFrame:
        """Replace rows whose keys appear in ``updates`` (or ``deletes``) and commit as ``version``."""
        if self.is_committed(version):
            return self.read(version)
        prior = self.base(version)
        if prior is None:
            return self.commit(updates, version)
        drop = updates.select(*keys)
        if deletes is not None:
            drop = drop.unionByName(deletes.select(*keys))
        kept = prior.join(drop.distinct(), list(keys), "left_anti").select(*prior.columns)
        stored = self.commit(kept.unionByName(updates.select(*prior.columns)), version)
        # the version before stays, for a reader that has just opened it
        for _, superseded in self.written[:-2]:
            remove_stage(self.spark, superseded)
        self.written = self.written[-2:]
        return stored

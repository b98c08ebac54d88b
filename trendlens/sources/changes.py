"""Tables kept as the changes of numbered batches.

A batch writes only its own changes, and a table is the merge of all of them.
The store's state is a manifest, which lists the live folders. A commit
writes the batch's tables, then a new manifest; so a stop at any point leaves
the previous state, and a batch that is run again finds its number taken or
starts afresh.

Folders are merged like the levels of a log-structured tree: FAN_IN
neighbours of one level become one folder of the next. After n batches a read
opens at most (FAN_IN - 1) folders on each of about log(n) levels, and a row
is rewritten once per level. Folders that a merge replaces stay on disk,
unlisted, as another reader may still need them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from trendlens.sources.storage import new_folder

FAN_IN = 8
_MANIFEST = "first bigint, last bigint, level int, path string"


class ChangeStore:
    """`merges` has, for each table, what reduces its changes without altering their merge.

    `partitions` names the column by which a table's folders are divided, if any.
    """

    def __init__(self, spark: SparkSession, root: str, merges: dict[str, Callable[[DataFrame], DataFrame]],
                 partitions: dict[str, str] | None = None):
        self.spark, self.root, self.merges, self.partitions = spark, root.rstrip("/"), merges, partitions or {}

    def folders(self) -> list[Row]:
        """The live folders, oldest batches first."""
        try:
            files = self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/manifests").inputFiles()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise
        if not files:
            return []
        # File names are listed, but only the newest manifest is read.
        newest = max(int(re.search(r"/version=(\d+)/", f)[1]) for f in files)
        manifest = self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/manifests/version={newest}")
        return sorted(manifest.collect(), key=lambda r: r["first"])

    def last_batch(self) -> int:
        """The number of the last batch; -1 before the first."""
        return max((r["last"] for r in self.folders()), default=-1)

    def read(self, table: str) -> DataFrame | None:
        """The changes of all batches to `table`; None before the first."""
        return self._read(self.folders(), table)

    def _read(self, folders: list[Row], table: str) -> DataFrame | None:
        paths = [f"{r['path']}/{table}" for r in folders]
        if table in self.partitions and paths:
            # Each folder is a partitioned table of its own.
            return reduce(DataFrame.unionByName, map(self.spark.read.parquet, paths))
        return self.spark.read.parquet(*paths) if paths else None

    def _write(self, tables: dict[str, DataFrame], first: int, last: int, level: int) -> Row:
        path = new_folder(self.spark, f"batches-{first}-{last}", self.root)
        for name, df in tables.items():
            columns = [self.partitions[name]] if name in self.partitions else []
            df.write.partitionBy(*columns).parquet(f"{path}/{name}")
        return Row(first=first, last=last, level=level, path=path)

    def commit(self, batch: int, tables: dict[str, DataFrame]) -> None:
        """Adds the changes of `batch`, unless it or a later one is in the store."""
        folders = self.folders()
        if any(r["last"] >= batch for r in folders):
            return
        folders.append(self._write(tables, batch, batch, 0))
        self._list(folders, 2 * batch)
        if len(merged := self._merged(folders)) < len(folders):
            self._list(merged, 2 * batch + 1)

    def _merged(self, folders: list[Row]) -> list[Row]:
        """The folders with each full level moved into a folder of the next."""
        for level in range(1 + max(r["level"] for r in folders)):
            full = [r for r in folders if r["level"] == level][:FAN_IN]
            if len(full) == FAN_IN:
                tables = {name: merge(self._read(full, name)) for name, merge in self.merges.items()}
                merged = self._write(tables, full[0]["first"], full[-1]["last"], level + 1)
                return self._merged([merged, *(r for r in folders if r not in full)])
        return folders

    def _list(self, folders: list[Row], version: int) -> None:
        rows = self.spark.createDataFrame([tuple(r) for r in folders], _MANIFEST)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/manifests/version={version}")

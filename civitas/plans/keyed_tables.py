"""Tables of a warehouse that are kept up to date by key, without rewriting what doesn't change.

Rows lie in buckets by a hash of their key. A run writes only the buckets that its changes fall into, to its own
folder, and a short list of the run that holds each bucket. Readers follow the list of the published run, so the
change becomes visible when the run is published, together with all else that it wrote.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from civitas.plans.warehouse import Warehouse, begin_run

BATCHES = "applied_batches"
Combine = Callable[[DataFrame, DataFrame], DataFrame]


def replace_by_key(key: str) -> Combine:
    """Stored rows whose key is among the changes are replaced, and new keys added."""
    return lambda stored, changes: stored.join(changes.select(key), key, "left_anti").unionByName(changes)


@dataclass
class KeyedTable:
    """Table ``name`` of a warehouse, with one row for each ``key``.

    Choose ``n_buckets`` for buckets of about a gigabyte; it must stay the same. Rows are written by the tasks that
    combined them, without another shuffle, so a bucket may have a file from each of these.
    """

    warehouse: Warehouse
    name: str
    key: str
    schema: StructType
    n_buckets: int = 16

    def _runs(self) -> dict[int, str]:
        """The run that wrote each bucket of the published table."""
        if self.warehouse.current_run() is None:
            return {}
        return {r.bucket: r.run_id for r in self.warehouse.table(f"{self.name}_buckets").collect()}

    def _read(self, runs: dict[int, str]) -> DataFrame:
        if not runs:
            # The limit tells the planner that there is nothing to join or to sort.
            return self.warehouse.spark.createDataFrame([], self.schema).limit(0)
        return self.warehouse.spark.read.schema(self.schema).parquet(*[f"{self.warehouse.run_path(run, self.name)}/bucket={b}" for b, run in runs.items()])

    def read(self) -> DataFrame:
        """The published table."""
        return self._read(self._runs())

    def merge(self, run_id: str, changes: DataFrame, combine: Combine) -> DataFrame:
        """Stage the table with ``changes``, which ``combine`` puts together with the stored rows of the same buckets."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).cast("int")
        runs, stored, path = self._runs(), {}, self.warehouse.run_path(run_id, self.name)
        if runs:
            # Changes are read twice: to find their buckets, and to be combined.
            changes = self.warehouse.stage(run_id, f"{self.name}_changes", changes)
            touched = {r.bucket for r in changes.select(bucket.alias("bucket")).distinct().collect()}
            stored = {b: run for b, run in runs.items() if b in touched}
        combine(self._read(stored), changes).withColumn("bucket", bucket).write.partitionBy("bucket").parquet(path)
        # Names of folders tell which buckets were written, so no rows are read for it.
        written = self.warehouse.spark.read.schema("bucket int").parquet(path).inputFiles()
        runs |= {int(re.search(r"/bucket=(\d+)/[^/]+$", file)[1]): run_id for file in written}
        self.warehouse.stage(run_id, f"{self.name}_buckets", self.warehouse.spark.createDataFrame(list(runs.items()), "bucket int, run_id string").coalesce(1))
        return self._read(runs)


def merge_batch(table: KeyedTable, batch: str, changes: DataFrame, combine: Combine) -> DataFrame:
    """Merge the batch named ``batch`` into a table that is alone in its warehouse, publish it and return it.

    A batch merged before is skipped, so running it again changes nothing.
    """
    wh = table.warehouse
    done = [r.batch for r in wh.table(BATCHES).collect()] if wh.current_run() else []
    if batch in done:
        return table.read()
    _, run_id = begin_run(wh.spark, wh.root)
    merged = table.merge(run_id, changes, combine)
    wh.stage(run_id, BATCHES, wh.spark.createDataFrame([(b,) for b in [*done, batch]], "batch string").coalesce(1))
    wh.commit(run_id)
    return merged

"""Result tables maintained by streaming jobs as per-batch deltas.

``foreachBatch`` may run a micro-batch again after a failure, so each batch
writes only its own aggregated changes under ``epoch=<id>`` (overwriting that
folder on a rerun) and then records the epoch in a commit log. Readers merge
the committed deltas with the table's merge rule (sums and maxima), so a
batch costs work in proportion to its own size, not to the table's. Every
``compact_every`` epochs the deltas so far are merged into a base snapshot,
which bounds the work of later reads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


@dataclass
class DeltaTable:
    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 50

    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema("epoch long").json(f"{self.path}/{name}")
        except AnalysisException:
            # Nothing has been committed yet.
            return None

    def _epochs(self, name: str) -> list[int]:
        log = self._log(name)
        return [] if log is None else sorted({r.epoch for r in log.collect()})

    def _mark(self, name: str, epoch: int) -> None:
        self.spark.createDataFrame([(epoch,)], "epoch long").coalesce(1).write.mode("append").json(f"{self.path}/{name}")

    def write(self, epoch: int, delta: DataFrame) -> None:
        delta.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")
        self._mark("_commits", epoch)
        # A batch that runs again finds its base complete, and must not overwrite what it would read.
        if epoch > 0 and epoch % self.compact_every == 0 and epoch not in self._epochs("_bases"):
            self.merge(self._merged()).write.mode("overwrite").parquet(f"{self.path}/base={epoch}")
            self._mark("_bases", epoch)

    def _merged(self) -> DataFrame | None:
        bases = self._epochs("_bases")
        base = bases[-1] if bases else -1
        parts = [f"{self.path}/epoch={e}" for e in self._epochs("_commits") if e > base]
        if base >= 0:
            parts.append(f"{self.path}/base={base}")
        if not parts:
            return None
        return self.spark.read.parquet(*parts)

    def read(self) -> DataFrame | None:
        rows = self._merged()
        return None if rows is None else self.merge(rows)

"""A keyed table kept by micro-batches as an append-only log, reduced on read.

``foreachBatch`` hands each micro-batch to :meth:`KeyedLog.apply`, which
reduces the batch to one row per key and writes it as its own batch folder.
Writing costs only the batch, not the table.  A replayed batch (after a failure
between writing and committing the checkpoint) overwrites the same folder with
the same rows, so every input row counts exactly once.  Reading combines the
batch folders with an associative reduction keyed like the table, so the
result does not depend on arrival order.

:meth:`KeyedLog.compact` folds all batches up to a given one into a base
version; later reads start from the newest base and only the batches after
it.  Folders behind a base are no longer read and can be expired by the
storage's own retention rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dinewell.operators.warehouse import hadoop_path

_BATCH = "batch="
_BASE = "base="


class KeyedLog:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partial: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partial = partial
        self.combine = combine

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.partial(batch).write.mode("overwrite").parquet(f"{self.path}/{_BATCH}{batch_id:012d}")

    def _ids(self, prefix: str) -> list[int]:
        fs, base = hadoop_path(self.spark, self.path)
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                marker = hadoop_path(self.spark, f"{self.path}/{name}/_SUCCESS")
                if marker[0].exists(marker[1]):
                    out.append(int(name[len(prefix):]))
        return sorted(out)

    def _rows(self, upto: int | None = None) -> DataFrame | None:
        bases = [b for b in self._ids(_BASE) if upto is None or b <= upto]
        start = bases[-1] if bases else -1
        batches = [b for b in self._ids(_BATCH) if b > start and (upto is None or b <= upto)]
        paths = [f"{self.path}/{_BASE}{start:012d}"] if bases else []
        paths += [f"{self.path}/{_BATCH}{b:012d}" for b in batches]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def read(self) -> DataFrame | None:
        """The table: the newest base and every committed batch after it, combined by key."""
        rows = self._rows()
        return None if rows is None else self.combine(rows)

    def compact(self, upto: int) -> None:
        """Write the combined table of every batch up to ``upto`` as a base version."""
        rows = self._rows(upto)
        if rows is not None:
            self.combine(rows).write.mode("overwrite").parquet(f"{self.path}/{_BASE}{upto:012d}")

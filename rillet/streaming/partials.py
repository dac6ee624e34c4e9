"""Tables kept as partial results, one for each epoch of a stream, that merge into the whole.

A sum of sums is the sum, and the largest of the largest values are the largest: such a result needs no state in the
stream. Each epoch adds the partial result of its own rows, and readers merge them. Every so often the merged table is
written as a snapshot, so that readers merge a bounded number of epochs. A key that holds a third of all rows is reduced
to a few rows within each epoch, by ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rillet.streaming.runner import EPOCH, SNAPSHOT, SNAPSHOT_EVERY, SNAPSHOTS, finished_writes, write_once


@dataclass(frozen=True)
class PartialTable:
    """A table at ``path``; ``merge`` turns the rows of several partial results into those of one."""

    path: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]

    def add(self, part: DataFrame, epoch: int) -> None:
        """Write the partial result of one epoch, once."""
        write_once(part, self.path, EPOCH, epoch)
        if (epoch + 1) % SNAPSHOT_EVERY == 0:
            write_once(self.read(part.sparkSession), f"{self.path}/{SNAPSHOTS}", SNAPSHOT, epoch)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The merged table, of the epochs ``before`` a given one if that is named."""

        def earlier(writes: dict[int, str]) -> dict[int, str]:
            return {number: folder for number, folder in writes.items() if before is None or number < before}

        snapshots = earlier(finished_writes(spark, f"{self.path}/{SNAPSHOTS}", SNAPSHOT))
        covered = max(snapshots, default=-1)
        folders = [folder for epoch, folder in earlier(finished_writes(spark, self.path)).items() if epoch > covered]
        if snapshots:
            folders.append(snapshots[covered])
        # Each folder is read on its own, as their paths name different partitions.
        parts = [spark.read.schema(self.schema).parquet(folder) for folder in folders]
        return self.merge(reduce(DataFrame.unionByName, parts)) if parts else spark.createDataFrame([], self.schema)

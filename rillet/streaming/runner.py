"""Run a streaming DataFrame into a queryable Parquet table, resumable from a checkpoint.

Three ways to materialize, by output mode:

* ``append``   - the Parquet file sink. Its commit log in the checkpoint and
  ``_spark_metadata`` in the output make every row appear exactly once, also
  after a stop and restart.
* ``complete`` - each micro-batch (epoch) writes the whole result table into
  its own ``epoch=N`` folder with ``foreachBatch``; readers take the newest epoch.
* ``update``   - each epoch writes only the keys it changed into ``epoch=N``;
  readers take, per key, the row of the newest epoch. This is how a keyed
  aggregate stays queryable while the stream runs.

Epochs are written once: every attempt gets a folder of its own, readers see only
finished attempts, and a retry of a finished epoch writes nothing. So no file is
ever overwritten, and a reader never meets half an epoch. A table in update mode is written whole as a snapshot every
hundred epochs, so readers merge a bounded number of them however long the stream runs.

``trigger='available_now'`` processes what is there (in several batches when
the source caps batch size) and stops; ``processing_time`` runs on an interval.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.tables import latest_by_key
from rillet.session import scratch_path

EPOCH = "epoch"
SNAPSHOTS = "snapshots"
SNAPSHOT = "snapshot"
ATTEMPT = "attempt"
#: Epochs from one snapshot of an update-mode table to the next.
SNAPSHOT_EVERY = 100
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamTarget:
    """Where one streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamTarget":
        base = scratch_path(spark, label)
        return cls(output=f"{base}/output", checkpoint=f"{base}/checkpoint")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streams inside this block with ``partitions`` shuffle (and state) partitions.

    A stateful stream fixes its number of state partitions when it first
    starts and keeps it in the checkpoint; adaptive execution does not resize
    it later. One partition per core of the cluster keeps every core busy
    without the overhead of many tiny state stores. The session setting is
    restored on leaving the block (a started query keeps its own copy).
    """
    if not partitions:
        yield
        return
    with session_setting(spark, "spark.sql.shuffle.partitions", str(int(partitions))):
        yield


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds inside the block only."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def cluster_cores(spark: SparkSession) -> int:
    """Cores available to the application (Spark's default parallelism)."""
    return spark.sparkContext.defaultParallelism


def start(
    stream: DataFrame,
    target: StreamTarget,
    mode: str,
    trigger: str = "available_now",
    interval: str = "10 seconds",
    query_name: str | None = None,
    partition_by: Sequence[str] = (),
    partitions: int | None = -1,
    keys: Sequence[str] = (),
) -> StreamingQuery:
    """Start the stream towards ``target``; returns the running query.

    ``partitions`` sets the state partitions of a new stream: -1 (default)
    means one per core of the cluster, None keeps the session's setting. With
    the ``keys`` of an update-mode table, snapshots are written regularly.
    """
    writer = stream.writeStream.outputMode(mode)
    if query_name:
        writer = writer.queryName(query_name)
    if mode == "append":
        writer = writer.format("parquet").option("path", target.output)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    else:
        schema = stream.schema

        def write_epoch(batch: DataFrame, epoch_id: int) -> None:
            write_once(batch, target.output, EPOCH, epoch_id)
            if mode == "update" and keys and (epoch_id + 1) % SNAPSHOT_EVERY == 0:
                snapshot_result(batch.sparkSession, target, schema, keys)

        writer = writer.foreachBatch(write_epoch)
    return _start(stream.sparkSession, writer, target.checkpoint, trigger, interval, partitions)


def start_epochs(stream: DataFrame, checkpoint: str, write_epoch: Callable[[DataFrame, int], None], trigger: str = "available_now", interval: str = "10 seconds") -> StreamingQuery:
    """Start the stream and give each micro-batch to ``write_epoch``, with its number.

    A batch may come again after a failure, so what it writes should go through ``write_once``. Its rows must be read by one
    action only, or be persisted, as streaming state is updated while they are computed.
    """
    return _start(stream.sparkSession, stream.writeStream.foreachBatch(write_epoch), checkpoint, trigger, interval, -1)


def _start(spark, writer, checkpoint, trigger, interval, partitions) -> StreamingQuery:
    if partitions == -1:
        partitions = cluster_cores(spark)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    else:
        writer = writer.trigger(processingTime=interval)
    # State lives on disk, whatever session the caller has built.
    with state_partitions(spark, partitions), session_setting(spark, STATE_STORE, ROCKSDB):
        return writer.start()


def run_available(stream: DataFrame, target: StreamTarget, mode: str, **kwargs) -> StreamingQuery:
    """Process everything available now, then stop; raises if the query failed."""
    return finish(start(stream, target, mode, trigger="available_now", **kwargs))


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query has stopped; raises if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder or file exists on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def finished_writes(spark: SparkSession, output: str, prefix: str = EPOCH, number: int | None = None) -> dict[int, str]:
    """Number and folder of every finished ``prefix=N`` below ``output``, or only of ``number``, in order of number.

    Spark marks a finished write with a ``_SUCCESS`` file, so one listing finds them all.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output}/{prefix}={'*' if number is None else number}/{ATTEMPT}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = {}
    for status in found:
        attempt = status.getPath().getParent()
        folders.setdefault(int(attempt.getParent().getName().split("=", 1)[1]), attempt.toString())
    return dict(sorted(folders.items()))


def write_once(df: DataFrame, output: str, prefix: str, number: int) -> None:
    """Write ``df`` as ``prefix=number`` below ``output``, unless an earlier attempt finished that."""
    if not finished_writes(df.sparkSession, output, prefix, number):
        df.write.parquet(f"{output}/{prefix}={number}/{ATTEMPT}={uuid.uuid4().hex}")


def read_epochs(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The rows of every finished epoch below ``output``."""
    epochs = finished_writes(spark, output)
    return spark.read.schema(schema).parquet(*epochs.values()) if epochs else spark.createDataFrame([], schema)


def read_result(spark: SparkSession, target: StreamTarget, mode: str, schema, keys: Sequence[str] = ()) -> DataFrame:
    """Read a materialized stream result as a batch DataFrame with ``schema``."""
    if mode == "append":
        if not path_exists(spark, target.output):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(target.output).select(*schema.fieldNames())
    epochs = finished_writes(spark, target.output)
    if not epochs:
        return spark.createDataFrame([], schema)
    newest = max(epochs)
    if mode == "complete":
        return spark.read.schema(schema).parquet(epochs[newest])
    values = [f.name for f in schema.fields if f.name not in keys]
    snapshots = finished_writes(spark, f"{target.output}/{SNAPSHOTS}", SNAPSHOT)
    covered = max(snapshots, default=-1)
    parts = []
    if snapshots:
        parts.append(spark.read.schema(schema).parquet(snapshots[covered]).withColumn(EPOCH, F.lit(covered).cast("long")))
    if newest > covered:
        with_epoch = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
        changes = spark.read.schema(with_epoch).option("basePath", target.output).parquet(*[path for epoch, path in epochs.items() if epoch > covered])
        parts.append(changes.select(*schema.fieldNames(), EPOCH))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    table = latest_by_key(merged, keys, [EPOCH], values)
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def snapshot_result(spark: SparkSession, target: StreamTarget, schema, keys: Sequence[str]) -> int | None:
    """Rewrite the current table of an update-mode result as one snapshot folder.

    Readers then merge the newest snapshot with the epochs after it instead of
    every epoch since the start, so reading cost stays proportional to the
    table plus recent changes. ``start`` does this regularly when it knows the
    keys. Returns the epoch the snapshot covers. Older
    folders are left in place; removing them is a storage housekeeping step.
    """
    newest = max(finished_writes(spark, target.output), default=None)
    if newest is not None:
        write_once(read_result(spark, target, "update", schema, keys), f"{target.output}/{SNAPSHOTS}", SNAPSHOT, newest)
    return newest


def materialize(spark: SparkSession, stream: DataFrame, label: str, mode: str, keys: Sequence[str] = (), target: StreamTarget | None = None, **kwargs) -> DataFrame:
    """Run ``stream`` over what is available and return its result table.

    With a ``target`` that an earlier call used, only what is new since then is processed; without one, all of it is.
    """
    target = target or StreamTarget.fresh(spark, label)
    run_available(stream, target, mode, keys=keys, **kwargs)
    return read_result(spark, target, mode, stream.schema, keys)

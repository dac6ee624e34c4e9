"""Keyed tables derived from changelogs and message logs.

A changelog becomes a table by keeping, per key, the row with the largest
order value. ``max_by`` over a struct does this as a partial aggregate, so a
key with millions of versions is reduced inside each map task before the
shuffle; the same expression works on a stream (update or complete mode).
Deletes (null values) are kept as the latest version and filtered when the
table is read, because a stream cannot retract a row it has emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.records import TOPIC_IDENTITY, distinct_records


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the row with the largest ``order`` (compared as a tuple)."""
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("__latest"))
    return latest.select(*keys, *[F.col("__latest")[v].alias(v) for v in values])


def live_rows(table: DataFrame, deleted: Column) -> DataFrame:
    """Drop keys whose latest version is a delete."""
    return table.where(~deleted)


def filter_table(table: DataFrame, predicate: Column) -> DataFrame:
    """A table derived from a table: a key is present while its latest version matches.

    Apply after ``latest_by_key`` so that an update that stops matching
    removes the key instead of leaving an older matching version behind.
    """
    return table.where(predicate)


def compact_log(log: DataFrame) -> DataFrame:
    """Log compaction: the last record per (topic, partition, key), null values deleting the key.

    Records with a null key cannot be compacted and are all kept. Redelivered copies count once; only records without a key
    need a step of their own for that, so every payload is shuffled once.
    """
    keyed = log.where(F.col("key").isNotNull())
    cols = ["offset", "key", "value", "timestamp"]
    last = keyed.groupBy("topic", "partition", "key").agg(F.max_by(F.struct(*cols), F.col("offset")).alias("__last"))
    last = last.select("topic", "partition", *[F.col("__last")[c].alias(c) for c in cols]).where(F.col("value").isNotNull())
    unkeyed = distinct_records(log.where(F.col("key").isNull()), TOPIC_IDENTITY).select("topic", "partition", *cols)
    return last.unionByName(unkeyed)

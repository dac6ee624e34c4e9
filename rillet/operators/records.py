"""Record identity: collapsing redelivered copies of the same record.

A message log can deliver one record more than once; copies agree on their
identity columns (for a topic: topic, partition and offset) and on every other
column. Collapsing them is a hash aggregate on the identity columns, which
spreads evenly over the cluster even when one payload key is hot, and Spark
pre-deduplicates inside each map task before the shuffle.

On a stream, ``dropDuplicates`` keeps every identity seen in state; pass a
watermark column to bound it with ``dropDuplicatesWithinWatermark``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC_IDENTITY = ("topic", "partition", "offset")
PARTITION_IDENTITY = ("partition", "offset")


def distinct_records(df: DataFrame, keys: Sequence[str] = PARTITION_IDENTITY, within_watermark: bool = False) -> DataFrame:
    """One row per record identity."""
    if within_watermark:
        return df.dropDuplicatesWithinWatermark(list(keys))
    return df.dropDuplicates(list(keys))


def topic_records(log: DataFrame, topic: str, distinct: bool = True) -> DataFrame:
    """Rows of one topic of an archived log, copies collapsed by (partition, offset).

    The topic filter is applied first so that it reaches the Parquet scan.
    """
    rows = log.where(F.col("topic") == F.lit(topic))
    return distinct_records(rows, PARTITION_IDENTITY) if distinct else rows

"""Time windows over a timestamp column: tumbling, hopping, expiry and top-k.

Windows are aligned to the epoch (UTC), start inclusive and end exclusive,
exactly as Spark's ``window`` function assigns them; the same expressions
serve batch DataFrames and streams. Sessions are in ``sequences``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _duration(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def assign_window(df: DataFrame, time: str, size_seconds: int) -> DataFrame:
    """Tag each row with the tumbling window holding its time (``window_start``, ``window_end``)."""
    w = F.window(time, _duration(size_seconds))
    return df.withColumn("__w", w).withColumns({"window_start": F.col("__w.start"), "window_end": F.col("__w.end")}).drop("__w")


def windowed_agg(
    df: DataFrame,
    time: str,
    size_seconds: int,
    keys: Sequence[str],
    aggs: Sequence[Column],
    step_seconds: int | None = None,
) -> DataFrame:
    """Aggregate per key and window; with ``step_seconds`` the windows overlap (hopping).

    A hopping window of size s and step p places each row in s/p windows.
    """
    if step_seconds and step_seconds != size_seconds:
        w = F.window(time, _duration(size_seconds), _duration(step_seconds))
    else:
        w = F.window(time, _duration(size_seconds))
    out = df.groupBy(w.alias("__w"), *keys).agg(*aggs)
    return out.select(*keys, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *[c for c in out.columns if c not in ("__w", *keys)])


def current_window_value(df: DataFrame, key: str, time: str, size_seconds: int, value: str, alias: str = "total") -> DataFrame:
    """Each key's total of ``value`` in the newest tumbling window holding its latest event.

    The newest window holding the latest event is the window with the largest
    start among the key's windows, so this is a windowed sum followed by a
    ``max_by`` per key: two partial aggregates, no join.
    """
    per_window = windowed_agg(df, time, size_seconds, [key], [F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias("__total")])
    latest = per_window.groupBy(key).agg(F.max_by(F.struct("window_start", "__total"), F.col("window_start")).alias("__latest"))
    return latest.select(key, F.col("__latest.window_start").alias("window_start"), F.col("__latest.__total").alias(alias))


def expire_windows(windowed: DataFrame, newest_time: Column, ttl_seconds: int) -> DataFrame:
    """Keep windows whose end is later than ``newest_time - ttl`` (``newest_time`` a timestamp Column)."""
    return windowed.where(F.col("window_end") > newest_time - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))


def topk_values(df: DataFrame, keys: Sequence[str], value: str, k: int, rank_alias: str = "rank") -> DataFrame:
    """The ``k`` largest non-null values per group, equal values kept as separate entries.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before
    the shuffle, so each map task sends at most ``k`` rows per group even when
    one group is hot.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(value))
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_alias, F.row_number().over(w))
    return ranked.where(F.col(rank_alias) <= k)

"""Grouped aggregates.

All of these are hash aggregates with a partial (map-side) step, so a hot
group key is pre-combined inside each map task and the shuffle carries at most
one row per key per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], column: str | None = None, alias: str = "count") -> DataFrame:
    """Rows per group (null keys form their own group); with ``column``, its non-null values."""
    counted = F.count(F.lit(1)) if column is None else F.count(F.col(column))
    return df.groupBy(*keys).agg(counted.alias(alias))


def distinct_count_by(df: DataFrame, key: str, value: str, alias: str = "distinct_count") -> DataFrame:
    """Distinct non-null values of ``value`` per non-null ``key``.

    Deduplicate ``(key, value)`` pairs first (a partial-aggregated shuffle on
    the pair, so a hot key is spread by value), then count per key. This form
    also runs on a stream in complete mode, where ``countDistinct`` is refused.
    """
    pairs = df.select(key, value).where(F.col(key).isNotNull() & F.col(value).isNotNull()).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, alias: str = "total", default_zero: bool = True) -> DataFrame:
    """Sum of non-null ``value`` per group, as bigint; 0 for all-null groups when ``default_zero``."""
    total = F.sum(F.col(value).cast("bigint"))
    if default_zero:
        total = F.coalesce(total, F.lit(0).cast("bigint"))
    return df.groupBy(*keys).agg(total.alias(alias))


def histogram_by(df: DataFrame, key: str, value: str, count_alias: str = "value_count", total_alias: str = "key_total") -> DataFrame:
    """Per (key, non-null value): occurrences, beside the key's total of non-null values.

    Two partial-aggregated group-bys and one join on the key; no group is ever
    collected into a single list.
    """
    per_value = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias(count_alias))
    )
    totals = sum_by(df, [key], value, total_alias)
    return per_value.join(totals, key, "inner")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column as typed rows.

    One pass over the data computes every statistic of every column; the
    result is then turned into one row per column with ``stack``.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, value_count, mean, stddev, min, max)")


def mean_group_size(df: DataFrame, keys: Sequence[str], having: Column | None = None, alias: str = "mean_size") -> DataFrame:
    """Average number of rows per group, over groups passing ``having`` (one row, null if none)."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    if having is not None:
        sizes = sizes.where(having)
    return sizes.agg(F.avg("__size").alias(alias))


def rows_at_max(counts: DataFrame, measure: str) -> DataFrame:
    """Rows of ``counts`` whose ``measure`` equals its maximum (ties all kept).

    The maximum is a global aggregate, which always has exactly one row, so
    broadcasting it is safe by construction; the join back is an equi-join on
    the measure, and both sides reuse the same aggregation exchange.
    """
    top = counts.agg(F.max(measure).alias("__max"))
    return counts.join(F.broadcast(top), F.col(measure) == F.col("__max"), "inner").drop("__max")


def top_by_count(df: DataFrame, key: str, n: int = 1, alias: str = "count") -> DataFrame:
    """The ``n`` most frequent non-null keys, ties broken by the smaller key.

    ``orderBy(...).limit(n)`` is planned as a per-task top-n followed by a
    merge of at most ``n`` rows per task, never a full sort.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return counts.orderBy(F.desc(alias), F.asc(key)).limit(n)

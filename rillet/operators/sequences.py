"""Order-dependent operators per key: running sums, at-or-after counts, lag, as-of joins, runs, gaps, sessions.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
key holding a third of the data would become one enormous task. Every operator
here therefore works in *slices*: the caller gives a slice expression that is
monotone in the order (for example the minute of the event time). The
operator

1. computes the answer inside each (key, slice) with a window function,
2. summarises each (key, slice) with a partial aggregate (a sum, or the last
   row), giving a table with one row per non-empty slice,
3. runs the cross-slice step (a prefix sum or a lag) over that small table, and
4. joins the slice summary back on (key, slice).

The result is exact. A hot key is spread over as many tasks as it has slices,
and the cross-slice step only sees one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "__slice"


def time_slice(ts: str | Column, slice_seconds: int) -> Column:
    """Slice index of a timestamp column: whole ``slice_seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(int(slice_seconds) * 1_000_000))


def millis_slice(ms: str | Column, slice_seconds: int) -> Column:
    """Slice index of an epoch-millisecond column."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(c / F.lit(int(slice_seconds) * 1000))


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, slice_expr: Column, alias: str = "running_total", opening: DataFrame | None = None
) -> DataFrame:
    """Sum of non-null ``value`` over the key's rows up to and including each row.

    ``order`` must be a total order within a key and ``slice_expr`` monotone in it. ``opening`` may hold a sum to start from
    for some keys (columns ``keys`` and ``opening``); it is joined to the slices, of which a key has few.
    """
    keys = list(keys)
    v = F.coalesce(F.col(value).cast("bigint"), F.lit(0).cast("bigint"))
    d = df.withColumn(SLICE, slice_expr)
    local_w = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__local", F.sum(v).over(local_w))
    slices = d.groupBy(*keys, SLICE).agg(F.sum(v).alias("__slice_total"))
    before_w = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, SLICE, F.coalesce(F.sum("__slice_total").over(before_w), F.lit(0).cast("bigint")).alias("__before"))
    if opening is not None:
        slices = slices.join(opening.select(*keys, "opening"), keys, "left")
        slices = slices.select(*keys, SLICE, (F.col("__before") + F.coalesce("opening", F.lit(0))).alias("__before"))
    out = d.join(slices, [*keys, SLICE], "left")
    return out.withColumn(alias, F.col("__local") + F.col("__before")).drop(SLICE, "__local", "__before")


def count_at_or_after(
    df: DataFrame,
    keys: Sequence[str],
    order_desc: Sequence[Column],
    flag: Column,
    slice_expr: Column,
    alias: str,
    frame: str = "range",
) -> DataFrame:
    """Number of flagged rows of the key at or after each row.

    ``order_desc`` is the order reversed (latest first). With ``frame='range'``
    rows tied on the (single) order column see each other, so tied rows get
    the same count; with ``frame='rows'`` the order is total and a row counts
    itself and the rows after it.
    """
    keys = list(keys)
    f = F.coalesce(flag.cast("bigint"), F.lit(0).cast("bigint"))
    d = df.withColumn(SLICE, slice_expr).withColumn("__flag", f)
    w = Window.partitionBy(*keys, SLICE).orderBy(*order_desc)
    w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if frame == "range" else w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__local", F.sum("__flag").over(w))
    slices = d.groupBy(*keys, SLICE).agg(F.sum("__flag").alias("__slice_total"))
    after_w = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(1, Window.unboundedFollowing)
    slices = slices.select(*keys, SLICE, F.coalesce(F.sum("__slice_total").over(after_w), F.lit(0).cast("bigint")).alias("__after"))
    out = d.join(slices, [*keys, SLICE], "left")
    return out.withColumn(alias, F.col("__local") + F.col("__after")).drop(SLICE, "__local", "__after", "__flag")


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], slice_expr: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + column`` holding the values of the key's previous row in ``order``.

    Null for the key's first row. ``order`` (column names) must be a total order.
    """
    keys = list(keys)
    d = df.withColumn(SLICE, slice_expr)
    w = Window.partitionBy(*keys, SLICE).orderBy(*order)
    d = d.withColumn("__prev", F.lag(F.struct(*columns)).over(w))
    last = d.groupBy(*keys, SLICE).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("__last"))
    lw = Window.partitionBy(*keys).orderBy(SLICE)
    last = last.select(*keys, SLICE, F.lag("__last").over(lw).alias("__prev_slice"))
    out = d.join(last, [*keys, SLICE], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__prev_slice"))
    out = out.withColumns({f"{prefix}{c}": prev[c] for c in columns})
    return out.drop(SLICE, "__prev", "__prev_slice")


def with_latest(
    events: DataFrame, facts: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str], slice_of: Callable[[Column], Column], order: Sequence[str] = (), alias: str = "latest"
) -> DataFrame:
    """As-of join: add ``alias``, a struct of the key's last fact at or before each event, or null when there is none.

    Both frames have the ``keys`` (none at all joins the two feeds as wholes) and a ``time`` of the same type. Facts of the
    same time follow ``order``. The struct holds ``time``, ``order`` and ``columns``. Null keys match nothing.
    """
    keys = list(keys)
    fields = list(dict.fromkeys([time, *order, *columns]))
    facts = facts.dropna(subset=keys) if keys else facts
    told = facts.select(*keys, F.col(time), F.lit(0).alias("__kind"), F.struct(*fields).alias("__fact"))
    asked = events.select(*keys, F.col(time), F.lit(1).alias("__kind"), F.struct(*events.columns).alias("__event"))
    rows = asked.unionByName(told, allowMissingColumns=True).withColumn(SLICE, slice_of(F.col(time)))
    # Facts sort before events of the same time, so each event sees them.
    here = Window.partitionBy(*keys, SLICE).orderBy(time, "__kind", "__fact").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = rows.groupBy(*keys, SLICE).agg(F.max("__fact").alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, SLICE, F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    found = rows.withColumn("__here", F.last("__fact", ignorenulls=True).over(here)).where("__kind = 1").join(slices, [*keys, SLICE], "left")
    return found.select("__event.*", F.coalesce("__here", "__carried").alias(alias))


def equal_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, columns: Sequence[str], measures: dict[str, Column], slice_expr: Column) -> DataFrame:
    """Longest runs of rows with the same ``value`` in ``order``: one row for each, numbered from 1 per key (``run_no``).

    ``first`` and ``last`` are structs of ``order`` and ``columns`` in the run's end rows, and each of ``measures`` is
    summed over its rows, null if all are null. Rows that tie in ``order`` and ``columns`` must have the same value.
    """
    keys = list(keys)
    ends = F.struct(*dict.fromkeys([*order, *columns]))
    d = df.select(*keys, value, slice_expr.alias(SLICE), ends.alias("__row"), *[m.alias(name) for name, m in measures.items()])

    def numbered(rows: DataFrame, within: list[str], by: list[str], number: str) -> DataFrame:
        w = Window.partitionBy(*within).orderBy(*by)
        # The first row of a group has no predecessor and starts a run, also when its value is null.
        starts = F.when(F.row_number().over(w) == 1, 1).when(F.lag(value).over(w).eqNullSafe(F.col(value)), 0).otherwise(1)
        return rows.withColumn("__starts", starts).withColumn(number, F.sum("__starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    sums = [F.sum(name).alias(name) for name in measures]
    local = numbered(d, [*keys, SLICE], ["__row"], "__part").groupBy(*keys, SLICE, "__part", value)
    local = local.agg(F.min("__row").alias("first"), F.max("__row").alias("last"), *sums)
    whole = numbered(local, keys, [SLICE, "__part"], "run_no").groupBy(*keys, "run_no", value)
    return whole.agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums)


def gap_summary(df: DataFrame, keys: Sequence[str], time: str, slice_expr: Column) -> DataFrame:
    """Per key: ``rows``, ``first_time``, ``last_time``, and the ``longest_gap`` between neighbouring times with its ``gap_start``.

    ``time`` is a number. Of equal gaps the earliest counts; a key with one row has null gap columns. Slices are summed up
    by their first and last time, so only these meet across slices.
    """
    keys = list(keys)

    def gap(later: Column, earlier: Column) -> Column:
        return F.when(earlier.isNotNull(), F.struct((later - earlier).alias("length"), (-earlier).alias("start")))

    d = df.select(*keys, F.col(time).alias("__t"), slice_expr.alias(SLICE))
    d = d.withColumn("__gap", gap(F.col("__t"), F.lag("__t").over(Window.partitionBy(*keys, SLICE).orderBy("__t"))))
    slices = d.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("rows"), F.min("__t").alias("first_time"), F.max("__t").alias("last_time"), F.max("__gap").alias("__gap"))
    slices = slices.withColumn("__between", gap(F.col("first_time"), F.lag("last_time").over(Window.partitionBy(*keys).orderBy(SLICE))))
    longest = F.greatest(F.max("__gap"), F.max("__between"))
    whole = slices.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), longest.alias("__gap"))
    return whole.select(*keys, "rows", "first_time", "last_time", F.col("__gap.length").alias("longest_gap"), (-F.col("__gap.start")).alias("gap_start"))


def sessions(df: DataFrame, keys: Sequence[str], time: str, gap_seconds: int, value: str, slice_expr: Column) -> DataFrame:
    """Gap sessions per key: a session ends when the next event is more than the gap later.

    Events exactly one gap apart share a session. Returns keys,
    ``session_start``, ``session_end`` (first and last event time),
    ``click_count`` and ``number_total`` (sum of non-null ``value``, 0 if none).
    """
    keys = list(keys)
    gap_us = int(gap_seconds) * 1_000_000
    t_us = F.unix_micros(F.col(time))
    d = df.withColumn(SLICE, slice_expr).withColumn("__t", t_us)
    w = Window.partitionBy(*keys, SLICE).orderBy("__t")
    prev = F.lag("__t").over(w)
    d = d.withColumn("__new", F.when(prev.isNull() | ((F.col("__t") - prev) > gap_us), 1).otherwise(0))
    d = d.withColumn("__local_id", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = d.groupBy(*keys, SLICE, "__local_id").agg(
        F.timestamp_micros(F.min("__t")).alias("session_start"),
        F.timestamp_micros(F.max("__t")).alias("session_end"),
        F.count(F.lit(1)).alias("click_count"),
        F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias("number_total"),
    )
    return merge_sessions(local, keys, gap_seconds)


def merge_sessions(parts: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Sessions from parts of sessions, in the columns of ``sessions``: parts that overlap or lie within the gap become one."""
    keys = list(keys)
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("__new", F.when(reached.isNull() | ((start - reached) > int(gap_seconds) * 1_000_000), 1).otherwise(0))
    parts = parts.withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = parts.groupBy(*keys, "__sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("click_count").alias("click_count"), F.sum("number_total").alias("number_total")
    )
    return merged.drop("__sid")


def running_max(df: DataFrame, order: Sequence[str], column: str, slice_expr: Column, alias: str) -> DataFrame:
    """Add the largest value of ``column`` up to and including each row, in ``order`` over all rows.

    ``slice_expr`` must rise with ``order``. Only one value per slice is carried on, so the rows are never sorted in one task.
    """
    d = df.withColumn(SLICE, slice_expr)
    here = F.max(column).over(Window.partitionBy(SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.max("__largest").over(Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1))
    slices = d.groupBy(SLICE).agg(F.max(column).alias("__largest")).select(SLICE, earlier.alias("__earlier"))
    return d.withColumn("__here", here).join(slices, SLICE).withColumn(alias, F.greatest("__here", "__earlier")).drop(SLICE, "__here", "__earlier")

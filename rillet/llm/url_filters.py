"""URL filters with dates: a capture is judged by the list entries that were active when it was fetched.

A list is a log of dated entries that add or remove a host or an address prefix in a category. Each becomes a validity
interval that ends with the next entry for the same target and category. Captures look up their address's prefixes and their host with all its parent
domains. Intervals are cut at period ends and joined by target and period, so that a target with a long history is
matched with the few intervals around the fetch, and a host with very many captures can be split by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 30
MATCH = "struct<target:string,category:string,listed_at:timestamp>"


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / (PERIOD_DAYS * 86400))


def url_targets(url: Column) -> Column:
    """What a list may name to cover an address: ``host/path`` cut at each slash, the host, and its parent domains."""
    bare = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?", ""), r"[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/:]*)", 1))
    path = F.filter(F.split(F.regexp_extract(bare, r"^[^/]*/(.*)$", 1), "/"), lambda part: part != "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.size(path)), lambda k: F.concat_ws("/", host, F.slice(path, 1, k)))
    return F.array_distinct(F.filter(F.concat(domains, prefixes), lambda target: target != ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``target``, ``category``, ``valid_from`` and ``valid_to`` (null: still valid) of every entry that adds a target.

    ``entries`` has ``target``, ``category``, ``listed_at`` and ``action`` (``add`` or ``remove``). Categories are
    independent: a target taken off one stays on the others. A removal wins over an addition at the same time. Entries without target or time are left out; repeated
    entries count once.
    """
    known = entries.filter(F.col("target").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin("add", "remove"))
    # Hosts have no case, but paths do.
    target = F.concat(F.lower(F.regexp_extract("target", "^[^/]*", 0)), F.regexp_replace("target", "^[^/]*", ""))
    latest = known.groupBy(target.alias("target"), "category", "listed_at").agg(F.max("action").alias("action"))
    ordered = latest.selectExpr("*", "lead(listed_at) OVER (PARTITION BY target, category ORDER BY listed_at) AS valid_to")
    return ordered.filter("action = 'add'").select("target", "category", F.col("listed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures with ``blocked`` and ``match``: the entry that blocks them. Of several, the longest target counts, then the first category by name.

    ``captures`` has ``capture_id`` (unique), ``url`` and ``fetched_at``. A null or empty address or a null time is never
    blocked. An entry holds from its own time on and ends just before the next one for its target and category. Extra columns stay,
    but ``blocked`` and ``match`` are replaced. Empty tables give no matches.
    """
    captures = captures.drop("blocked", "match")
    last = captures.agg(F.max("fetched_at")).first()[0]
    intervals = validity_intervals(entries)
    # Nothing is fetched after the last capture, so an open interval needs no later period.
    end = F.least(F.coalesce("valid_to", F.lit(last).cast("timestamp")), F.lit(last).cast("timestamp"))
    intervals = intervals.filter(F.col("valid_from") <= end).withColumn("period", F.explode(F.sequence(_period(F.col("valid_from")), _period(end))))
    looked_up = captures.select("capture_id", "fetched_at", _period(F.col("fetched_at")).alias("period"), F.explode(url_targets(F.col("url"))).alias("target"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    matches = looked_up.join(intervals, ["target", "period"]).filter(active)
    best = matches.groupBy("capture_id").agg(F.min_by(F.struct("target", "category", F.col("valid_from").alias("listed_at")), F.struct(-F.length("target"), "target", "category")).cast(MATCH).alias("match"))
    return captures.join(best, "capture_id", "left").withColumn("blocked", F.col("match").isNotNull())

"""Visitor reports from clicks: conversions per page, masked visitors, page versions, and windows read at an instant.

A click is one distinct (partition, offset). Clicks meet purchases and page versions by as-of joins over slices of time, so
that a busy user or page is spread over tasks, and everything else is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.payloads import decode_object, utf8_text
from rillet.functions.udfs import apply_udf
from rillet.operators.records import distinct_records
from rillet.operators.sequences import previous_in_order, with_latest
from rillet.operators.tables import latest_by_key
from rillet.plans.clicks import CLICK_PAYLOAD_SCHEMA, PURCHASE_PAYLOAD_SCHEMA, PURCHASE_TOPIC, click_topic_records, email_user
from rillet.plans.pages import PAGE_PAYLOAD_SCHEMA, PAGE_TOPIC
from rillet.sources.tables import read_table

HOUR_US = 3_600_000_000
RECORD_ORDER = ["time", "partition", "offset"]


def _hour(time: Column) -> Column:
    return F.floor(time / HOUR_US)


# --- conversions ----------------------------------------------------------------


def conversions(clicks: DataFrame, purchases: DataFrame, descriptions: DataFrame, within_us: int = HOUR_US) -> DataFrame:
    """Clicks, visitors and credited purchases per page.

    A purchase is credited to the user's latest click, unless that lies more than ``within_us`` microseconds back.
    """
    sums = F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0))
    credited = with_latest(purchases, clicks, ["user"], "time", ["uri"], _hour, order=["partition", "offset"], alias="click")
    credited = credited.where(F.col("click.time") >= F.col("time") - within_us)
    # One row per page and currency, however many purchases a page leads to.
    paid = credited.groupBy(F.col("click.uri").alias("uri"), "currency").agg(F.count(F.lit(1)).alias("n"), sums.alias("amount"))
    entry = F.when(F.col("currency").isNotNull(), F.struct("currency", "amount"))
    paid = paid.groupBy("uri").agg(F.sum("n").alias("purchases"), F.map_from_entries(F.collect_list(entry)).alias("amounts"))
    seen = clicks.groupBy("uri", "user").agg(F.count(F.lit(1)).alias("n")).groupBy("uri").agg(F.sum("n").alias("clicks"), F.count("user").alias("visitors"))
    report = seen.join(paid, "uri", "left").join(descriptions, "uri", "left")
    return report.select("uri", "clicks", "visitors", F.coalesce("purchases", F.lit(0)).alias("purchases"), F.coalesce("amounts", F.create_map().cast("map<string,bigint>")).alias("amounts"), "description")


def page_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages lead to purchases, from the raw click, purchase and page topics."""
    log = read_table(spark, data_dir, "topic_log")
    time = F.unix_micros("timestamp").alias("time")
    clicks = click_topic_records(log).select("partition", "offset", time, decode_object("payload", CLICK_PAYLOAD_SCHEMA).alias("r")).where("r.uri IS NOT NULL")
    clicks = clicks.select(*RECORD_ORDER, "r.uri", email_user(F.col("r")).alias("user"))
    rows = log.where(F.col("topic") == PURCHASE_TOPIC).select("partition", "offset", time, decode_object(utf8_text("value"), PURCHASE_PAYLOAD_SCHEMA).alias("r"))
    purchases = distinct_records(rows).where("r IS NOT NULL").select(*RECORD_ORDER, "r.currency", "r.amount", F.lower(F.trim("r.username")).alias("user"))
    pages = log.where((F.col("topic") == PAGE_TOPIC) & F.col("key").isNotNull()).select(utf8_text("key").alias("uri"), "partition", "offset", time, utf8_text("value").alias("payload"))
    latest = latest_by_key(pages, ["uri"], RECORD_ORDER, ["payload"])
    return conversions(clicks, purchases, latest.select("uri", decode_object("payload", PAGE_PAYLOAD_SCHEMA)["description"].alias("description")))


CONVERSIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp" AS t, decode(key) AS k, decode(value) AS v FROM topic_log),
o AS MATERIALIZED (SELECT * FROM l WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
c AS (SELECT t, partition, "offset", json_extract_string(v, '$.uri') AS uri,
        lower(trim(split_part(coalesce(json_extract_string(v, '$.email'), json_extract_string(v, '$.user_email')), '@', 1))) AS usr
      FROM o WHERE topic = 'web.clicks' AND json_extract_string(v, '$.uri') IS NOT NULL),
p AS (SELECT partition, "offset", t, lower(trim(json_extract_string(v, '$.username'))) AS usr, json_extract_string(v, '$.currency') AS currency,
        TRY_CAST(json_extract(v, '$.amount') AS BIGINT) AS amount FROM o WHERE topic = 'shop.purchases'),
b AS (SELECT any_value(p.currency) AS currency, any_value(p.amount) AS amount, arg_max(c.uri, (c.t, c.partition, c."offset")) AS uri
      FROM p JOIN c ON p.usr = c.usr AND c.t <= p.t AND c.t >= p.t - INTERVAL 1 HOUR GROUP BY p.partition, p."offset"),
m AS (SELECT uri, currency, count(*) AS n, coalesce(sum(amount), 0)::BIGINT AS amount FROM b GROUP BY 1, 2),
a AS (SELECT uri, sum(n) AS purchases, map_from_entries(coalesce(list((currency, amount)) FILTER (currency IS NOT NULL), [])) AS amounts FROM m GROUP BY 1),
d AS (SELECT k AS uri, arg_max(CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN coalesce(json_extract_string(v, '$.description'), '<null>') ELSE '<null>' END, (t, partition, "offset")) AS description
      FROM l WHERE topic = 'web.pages' AND k IS NOT NULL GROUP BY 1)
SELECT c.uri, count(*)::BIGINT AS clicks, count(DISTINCT usr)::BIGINT AS visitors, coalesce(any_value(purchases), 0)::BIGINT AS purchases,
  coalesce(any_value(amounts), MAP {}) AS amounts, nullif(any_value(description), '<null>') AS description
FROM c LEFT JOIN a USING (uri) LEFT JOIN d USING (uri) GROUP BY 1
"""


# --- masked visitors --------------------------------------------------------------


def email_digest(email: str) -> str:
    """SHA-256 of an email without outer spaces and in lower case."""
    return hashlib.sha256(email.strip(" ").lower().encode()).hexdigest()


def masked_activity(clicks: DataFrame, mask: Callable[[str], str | None] = email_digest) -> DataFrame:
    """Clicks, pages and times per visitor, told apart by ``mask``, any function from an email to a text or None.

    The function runs once for each distinct email. Clicks of all emails with the same result are one visitor's.
    """
    times = [F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click")]
    known = clicks.where(F.col("email").isNotNull()).groupBy("email", "uri").agg(F.count(F.lit(1)).alias("clicks"), F.min("record_time").alias("first_click"), F.max("record_time").alias("last_click"))
    masked = apply_udf(known.select("email").distinct(), mask, ["email"], "visitor_id")
    visited = known.join(masked, "email").groupBy("visitor_id", "uri").agg(F.sum("clicks").alias("clicks"), *times)
    return visited.groupBy("visitor_id").agg(F.sum("clicks").alias("clicks"), F.count("uri").alias("pages"), *times)


def masked_visitor_activity(spark: SparkSession, data_dir: str, mask: Callable[[str], str | None] = email_digest) -> DataFrame:
    """What each visitor does on the site, without revealing emails."""
    return masked_activity(distinct_records(read_table(spark, data_dir, "web_clicks")), mask)


MASKED_ACTIVITY_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks WHERE email IS NOT NULL)
SELECT sha256(lower(trim(email))) AS visitor_id, count(*)::BIGINT AS clicks, count(DISTINCT uri)::BIGINT AS pages, min(record_time) AS first_click, max(record_time) AS last_click
FROM c GROUP BY 1
"""


# --- page versions -----------------------------------------------------------------


def version_clicks(versions: DataFrame, clicks: DataFrame) -> DataFrame:
    """When each version of a page was live, and the clicks and visitors it drew.

    Clicks on a page before its first version are counted in a row with a null ``change_seq``.
    """
    timed = versions.select("uri", F.unix_micros("changed_at").alias("time"), "change_seq", "description")
    # The next version is the previous one in reversed order.
    backwards = timed.withColumns({"back": -F.col("time"), "back_seq": -F.col("change_seq")})
    lives = previous_in_order(backwards, ["uri"], ["back", "back_seq"], ["time"], _hour(F.col("back")), prefix="next_")
    seen = clicks.select("uri", F.unix_micros("record_time").alias("time"), F.lower(F.trim("email")).alias("visitor"))
    seen = with_latest(seen, timed, ["uri"], "time", ["change_seq"], _hour, order=["change_seq"], alias="version")
    drawn = seen.groupBy("uri", F.col("version.change_seq").alias("change_seq"), "visitor").agg(F.count(F.lit(1)).alias("n"))
    drawn = drawn.groupBy("uri", "change_seq").agg(F.sum("n").alias("clicks"), F.count("visitor").alias("visitors"))
    counted = lives.join(drawn, ["uri", "change_seq"], "left").select("uri", "change_seq", "description", F.col("time").alias("live_from"), F.col("next_time").alias("live_to"), "clicks", "visitors")
    first = timed.groupBy("uri").agg(F.min("time").alias("live_to"))
    nothing = {"description": F.lit(None).cast("string"), "live_from": F.lit(None).cast("bigint")}
    early = drawn.where("change_seq IS NULL").join(first, "uri", "left").withColumns(nothing).select(*counted.columns)
    rows = counted.unionByName(early)
    zero = F.lit(0).cast("bigint")
    return rows.select(
        "uri", "change_seq", "description", F.timestamp_micros("live_from").alias("live_from"), F.timestamp_micros("live_to").alias("live_to"), F.coalesce("clicks", zero).alias("clicks"), F.coalesce("visitors", zero).alias("visitors")
    )


def page_version_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each version of a page did."""
    return version_clicks(read_table(spark, data_dir, "page_changes"), distinct_records(read_table(spark, data_dir, "web_clicks")))


VERSION_CLICKS_SQL = """
WITH v AS (SELECT uri, change_seq, description, changed_at AS a, lead(changed_at) OVER (PARTITION BY uri ORDER BY changed_at, change_seq) AS b FROM page_changes),
c AS (SELECT DISTINCT ON (partition, "offset") uri, record_time AS t, lower(trim(email)) AS visitor FROM web_clicks),
e AS (SELECT c.uri, count(*) AS clicks, count(DISTINCT visitor) AS visitors, any_value(f.a) AS b FROM c LEFT JOIN (SELECT uri, min(a) AS a FROM v GROUP BY 1) f USING (uri) WHERE f.a IS NULL OR c.t < f.a GROUP BY 1)
SELECT v.uri, v.change_seq, any_value(v.description) AS description, any_value(v.a) AS live_from, any_value(v.b) AS live_to, count(c.t)::BIGINT AS clicks, count(DISTINCT visitor)::BIGINT AS visitors
FROM v LEFT JOIN c ON v.uri = c.uri AND c.t >= v.a AND (v.b IS NULL OR c.t < v.b) GROUP BY 1, 2
UNION ALL SELECT uri, NULL, NULL, NULL, b, clicks::BIGINT, visitors::BIGINT FROM e
"""


# --- overlapping windows at an instant ------------------------------------------------


def hopping_totals_at(clicks: DataFrame, instant: datetime | Column, step_seconds: int = 10) -> DataFrame:
    """Each page's number total in the newest overlapping window with its latest click, and in the newest one at ``instant``.

    Of the windows that hold a time, the newest starts at the last step before it. So of the clicks up to the instant it
    only holds those since that step, whatever the length of the windows, and no click is copied into several windows.
    """
    at = F.unix_micros(F.lit(instant) if isinstance(instant, datetime) else instant)
    step = F.lit(step_seconds * 1_000_000)
    time = F.unix_micros("record_time")
    steps = clicks.where(time <= at).groupBy("uri", F.floor(time / step).alias("step")).agg(F.max("record_time").alias("latest_click"), F.coalesce(F.sum(F.col("number").cast("bigint")), F.lit(0)).alias("total"))
    latest = steps.groupBy("uri").agg(F.max(F.struct("step", "latest_click", "total")).alias("l"))
    return latest.select(
        "uri", "l.latest_click", F.timestamp_micros(F.col("l.step") * step).alias("window_start"), F.col("l.total").alias("current_total"),
        F.when(F.col("l.step") == F.floor(at / step), F.col("l.total")).otherwise(F.lit(0)).alias("total_at_instant"),
    )


def hopping_totals_at_instant(spark: SparkSession, data_dir: str, instant: datetime | None = None) -> DataFrame:
    """Each page's one-minute totals at ``instant``, by default the time of the newest click."""
    clicks = read_table(spark, data_dir, "web_clicks")
    if instant is None:
        newest = clicks.agg(F.unix_micros(F.max("record_time"))).first()[0]
        return hopping_totals_at(distinct_records(clicks), F.timestamp_micros(F.lit(newest).cast("bigint")))
    return hopping_totals_at(distinct_records(clicks), instant)


HOPPING_TOTALS_AT_NEWEST_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks),
w AS (SELECT uri, time_bucket(INTERVAL 10 SECOND, record_time) - k * INTERVAL 10 SECOND AS a, number FROM c, range(6) r(k)),
s AS (SELECT uri, a, coalesce(sum(number), 0)::BIGINT AS total FROM w GROUP BY 1, 2),
l AS (SELECT uri, max(record_time) AS latest_click, time_bucket(INTERVAL 10 SECOND, max(record_time)) AS window_start FROM c GROUP BY 1),
t AS (SELECT time_bucket(INTERVAL 10 SECOND, max(record_time)) AS a FROM web_clicks)
SELECT l.uri, latest_click, window_start, s.total AS current_total, coalesce(n.total, 0) AS total_at_instant
FROM l JOIN s ON s.uri = l.uri AND s.a = l.window_start LEFT JOIN s n ON n.uri = l.uri AND n.a = (SELECT a FROM t)
"""

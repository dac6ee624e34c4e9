"""Clickstream jobs: filtered and sanitized streams, keyed tables, windowed totals, top-k.

Inputs: ``web_clicks`` (decoded click records: partition, offset,
record_time, email, timestamp, uri, number, attributes) and the click topic
of the archived message log. A click is one distinct (partition, offset):
redelivered copies are collapsed before anything is counted.

Windows are over ``record_time`` (the record timestamp), aligned to the epoch,
start inclusive, end exclusive. Per-uri order-dependent answers (running
totals, sessions) use sliced operators so that a hot uri, which can hold a
large share of all clicks, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.payloads import decode_object, is_json_object, missing_required_keys, sorted_key_set, utf8_text
from rillet.functions.text import label_from_position
from rillet.operators.aggregates import histogram_by
from rillet.operators.joins import interval_condition, join_streams, skew_salted_join
from rillet.operators.records import distinct_records
from rillet.operators.sequences import merge_sessions, running_sum, sessions, time_slice
from rillet.operators.windows import assign_window, current_window_value, expire_windows, topk_values, windowed_agg
from rillet.sources.tables import read_table, stream_table
from rillet.sources.topics import keyed_json_records, write_record_folder
from rillet.streaming import runner
from rillet.streaming.partials import PartialTable

CLICK_TOPIC = "web.clicks"
PURCHASE_TOPIC = "shop.purchases"
CLICK_COLUMNS = ["partition", "offset", "record_time", "email", "timestamp", "uri", "number"]

# Slice length for per-uri ordered computations: one minute of record time.
URI_SLICE_SECONDS = 60

# Declared click payload: the email field was renamed user_email late in the log.
CLICK_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("number", T.IntegerType()),
    ]
)
PURCHASE_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("username", T.StringType()), T.StructField("currency", T.StringType()), T.StructField("amount", T.IntegerType())]
)


def count_and_total(value: str) -> list[Column]:
    """``click_count`` and ``number_total`` (sum of non-null values, 0 if none)."""
    return [
        F.count(F.lit(1)).alias("click_count"),
        F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias("number_total"),
    ]


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_clicks")


def _distinct_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(_clicks(spark, data_dir))


# --- per-row transforms --------------------------------------------------------


def uri_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click labelled by its uri from character 12 on, upper-cased."""
    return _clicks(spark, data_dir).select("partition", "offset", "uri", label_from_position("uri", 12).alias("uri_label"))


URI_LABELS_SQL = """
SELECT partition, "offset", uri, upper(substr(uri, 12)) AS uri_label FROM web_clicks
"""


def clicks_matching_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with number > 100 whose uri starts with 'http://www.k', with a label."""
    df = _clicks(spark, data_dir).where((F.col("number") > 100) & F.col("uri").startswith("http://www.k"))
    return df.select("uri", "number", label_from_position("uri", 12).alias("uri_label"))


CLICKS_MATCHING_PATTERN_SQL = """
SELECT uri, number, upper(substr(uri, 12)) AS uri_label FROM web_clicks
WHERE number > 100 AND uri LIKE 'http://www.k%'
"""


def threshold_clicks(clicks: DataFrame, minimum: int = 100) -> DataFrame:
    """Clicks whose number is at least ``minimum`` (null numbers dropped); batch or stream."""
    return clicks.where(F.col("number") >= minimum).select(*CLICK_COLUMNS)


def clicks_over_threshold(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """The derived stream of clicks with number >= 100, kept in a Parquet folder.

    Runs the click table as a stream into an append-mode Parquet sink with a
    checkpoint, so a later run picks up only new files and never repeats rows.
    """
    stream = threshold_clicks(stream_table(spark, data_dir, "web_clicks"))
    return runner.materialize(spark, stream, "clicks-over-threshold", "append", target=target)


CLICKS_OVER_THRESHOLD_SQL = """
SELECT partition, "offset", record_time, email, "timestamp", uri, number FROM web_clicks WHERE number >= 100
"""


def sanitized_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks without the email, keyed by uri; also published as keyed JSON records."""
    clicks = _clicks(spark, data_dir)
    out = clicks.select(F.col("uri").alias("key"), "timestamp", "uri", "number")
    path = runner.StreamTarget.fresh(spark, "sanitized-clicks").output
    write_record_folder(keyed_json_records(out, "key", ["timestamp", "uri", "number"]), path)
    return out


SANITIZED_CLICKS_SQL = """
SELECT uri AS key, "timestamp", uri, number FROM web_clicks
"""


def clicks_keyed_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks keyed by uri and hash-partitioned by it, so one uri shares one output partition."""
    clicks = _clicks(spark, data_dir)
    keyed = clicks.select(F.col("uri").alias("key"), *CLICK_COLUMNS)
    path = runner.StreamTarget.fresh(spark, "clicks-by-uri").output
    keyed.repartition("key").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


CLICKS_KEYED_SQL = """
SELECT uri AS key, partition, "offset", record_time, email, "timestamp", uri, number FROM web_clicks
"""


def score_click(df: DataFrame) -> DataFrame:
    """Scoring processor: a deterministic score 0-100 from the record's own fields.

    A redelivered copy has equal fields, so it gets the same score.
    """
    h = F.xxhash64("partition", "offset", "uri", "number")
    return df.withColumn("score", F.pmod(h, F.lit(101)).cast("int"))


def apply_processors(df: DataFrame, *processors) -> DataFrame:
    """Pass records through a chain of DataFrame -> DataFrame processors."""
    for p in processors:
        df = df.transform(p)
    return df


def scored_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click through the scoring processor, published keyed by uri."""
    clicks = _clicks(spark, data_dir).select("partition", "offset", "uri", "number")
    scored = apply_processors(clicks, score_click)
    path = runner.StreamTarget.fresh(spark, "scored-clicks").output
    write_record_folder(keyed_json_records(scored, "uri", ["partition", "offset", "uri", "number", "score"]), path, key_partitioned=True)
    return scored


def sample_clicks(spark: SparkSession, data_dir: str, fraction: float = 0.10, seed: int | None = None) -> DataFrame:
    """Each click kept independently with probability ``fraction`` (Bernoulli sampling)."""
    return _clicks(spark, data_dir).select("partition", "offset", "uri", "number").sample(withReplacement=False, fraction=fraction, seed=seed)


def encode_clicks_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks as keyed JSON records: key = uri, value = email, timestamp, uri, number (nulls kept)."""
    return keyed_json_records(_clicks(spark, data_dir), "uri", ["email", "timestamp", "uri", "number"])


ENCODED_CLICKS_SQL = """
SELECT uri AS key, json_object('email', email, 'timestamp', "timestamp", 'uri', uri, 'number', number)::VARCHAR AS value FROM web_clicks
"""


def click_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click tagged with its one-hour tumbling window."""
    clicks = _clicks(spark, data_dir).select("partition", "offset", "record_time")
    return assign_window(clicks, "record_time", 3600)


CLICK_WINDOWS_SQL = """
SELECT partition, "offset", record_time, time_bucket(INTERVAL 1 HOUR, record_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, record_time) + INTERVAL 1 HOUR AS window_end FROM web_clicks
"""


# --- nested attributes --------------------------------------------------------


def flatten_click_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attribute entry; clicks without attributes kept once with nulls."""
    clicks = _distinct_clicks(spark, data_dir).select("partition", "offset", F.explode_outer("attributes").alias("a"))
    return clicks.select("partition", "offset", F.col("a.name").alias("name"), F.col("a.element").alias("element"), F.col("a.content").alias("content"))


FLATTENED_ATTRIBUTES_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", attributes FROM web_clicks)
SELECT partition, "offset", a.name AS name, a.element AS element, a."content" AS "content"
FROM c, LATERAL (SELECT unnest(attributes) AS a) WHERE len(attributes) > 0
UNION ALL
SELECT partition, "offset", NULL, NULL, NULL FROM c WHERE attributes IS NULL OR len(attributes) = 0
"""


def nest_attributes(df: DataFrame, column: str = "attributes") -> DataFrame:
    """Pack a list of (name, element, content) into a map name -> (element, content).

    Entries with a null name are left out; when a name repeats, the entry
    latest in the list wins. Rows without any named entry are dropped.
    """
    named = F.filter(F.col(column), lambda e: e["name"].isNotNull())
    reversed_named = F.reverse(named)
    names = F.transform(reversed_named, lambda e: e["name"])
    last_wins = F.filter(reversed_named, lambda e, i: F.array_position(names, e["name"]) == i + 1)
    entries = F.transform(last_wins, lambda e: F.struct(e["name"].alias("key"), F.struct(e["element"].alias("element"), e["content"].alias("content")).alias("value")))
    return df.withColumn(column, F.map_from_entries(entries)).where(F.size(F.col(column)) > 0)


def nest_click_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's attribute entries as a map from name to (element, content)."""
    clicks = _distinct_clicks(spark, data_dir).select("partition", "offset", "attributes")
    return nest_attributes(clicks)


NESTED_ATTRIBUTES_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", attributes FROM web_clicks),
e AS (SELECT partition, "offset", u.a AS a, u.i AS i FROM c, LATERAL (SELECT unnest(attributes) AS a, generate_subscripts(attributes, 1) AS i) u),
last AS (SELECT partition, "offset", a.name AS name, arg_max(a, i) AS a FROM e WHERE a.name IS NOT NULL GROUP BY 1, 2, 3)
SELECT partition, "offset", map_from_entries(list({'key': name, 'value': {'element': a.element, 'content': a."content"}})) AS attributes
FROM last GROUP BY 1, 2
"""


# --- keyed aggregates ---------------------------------------------------------


def uri_totals(clicks: DataFrame) -> DataFrame:
    """Per uri: total of non-null numbers (0 if none) and click count; batch or stream."""
    return clicks.groupBy("uri").agg(
        F.coalesce(F.sum(F.col("number").cast("bigint")), F.lit(0).cast("bigint")).alias("total_number"),
        F.count(F.lit(1)).alias("uri_count"),
    )


def uri_number_totals(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """Per-uri totals kept as a keyed table by a stream in update mode.

    Redelivered clicks are dropped in streaming state; each trigger writes the
    uris it changed, and the table is read as the newest row per uri.
    """
    clicks = distinct_records(stream_table(spark, data_dir, "web_clicks"))
    return runner.materialize(spark, uri_totals(clicks), "uri-number-totals", "update", keys=["uri"], target=target)


URI_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks)
SELECT uri, coalesce(sum(number), 0)::BIGINT AS total_number, count(*)::BIGINT AS uri_count FROM c GROUP BY 1
"""


def uri_number_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (uri, number): occurrences, beside the uri's total of numbers."""
    h = histogram_by(_distinct_clicks(spark, data_dir), "uri", "number", "number_count", "uri_total")
    return h.select("uri", "number", "number_count", "uri_total")


URI_HISTOGRAM_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks),
t AS (SELECT uri, coalesce(sum(number), 0)::BIGINT AS uri_total FROM c GROUP BY 1)
SELECT c.uri, c.number, count(*)::BIGINT AS number_count, t.uri_total FROM c JOIN t USING (uri)
WHERE c.number IS NOT NULL GROUP BY 1, 2, 4
"""


def running_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the new running total of numbers for its uri.

    Clicks of a uri are ordered by (record_time, partition, offset); the
    running sum is computed per one-minute slice and offset by the totals of
    earlier slices.
    """
    clicks = _distinct_clicks(spark, data_dir).select("uri", "partition", "offset", "record_time", "number")
    order = [F.col("record_time"), F.col("partition"), F.col("offset")]
    out = running_sum(clicks, ["uri"], order, "number", time_slice("record_time", URI_SLICE_SECONDS))
    return out.select("uri", "partition", "offset", "running_total")


RUNNING_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks)
SELECT uri, partition, "offset", (sum(coalesce(number, 0)) OVER (
  PARTITION BY uri ORDER BY record_time, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_total
FROM c
"""


RUNNING_TOTAL_SCHEMA = T.StructType(
    [T.StructField("uri", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("record_time", T.TimestampType()), T.StructField("running_total", T.LongType())]
)


def _add_openings(parts: DataFrame) -> DataFrame:
    return parts.groupBy("uri").agg(F.sum("opening").alias("opening"))


def running_click_totals_stream(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """The new total of a page's numbers after every single click, emitted by a stream.

    Clicks arrive in the order of (record_time, partition, offset). Each micro-batch sums its own clicks in slices of time,
    starting from the pages' totals over all earlier batches, so a hot page is spread over tasks; a redelivered click is
    dropped in streaming state. Returns the rows of all batches so far; with the same ``target`` the job goes on.
    """
    target = target or runner.StreamTarget.fresh(spark, "running-click-totals")
    arrived, emitted = f"{target.output}/arrived", f"{target.output}/emitted"
    openings = PartialTable(f"{target.output}/openings", T.StructType([T.StructField("uri", T.StringType()), T.StructField("opening", T.LongType())]), _add_openings)
    clicks = distinct_records(stream_table(spark, data_dir, "web_clicks")).select("uri", "partition", "offset", "record_time", "number")

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        runner.write_once(batch, arrived, runner.EPOCH, epoch)
        new = session.read.schema(batch.schema).parquet(*runner.finished_writes(session, arrived, number=epoch).values())
        order = [F.col("record_time"), F.col("partition"), F.col("offset")]
        totals = running_sum(new, ["uri"], order, "number", time_slice("record_time", URI_SLICE_SECONDS), opening=openings.read(session, before=epoch))
        runner.write_once(totals.select(*RUNNING_TOTAL_SCHEMA.fieldNames()), emitted, runner.EPOCH, epoch)
        openings.add(new.groupBy("uri").agg(F.coalesce(F.sum(F.col("number").cast("bigint")), F.lit(0)).alias("opening")), epoch)

    runner.finish(runner.start_epochs(clicks, target.checkpoint, write_epoch))
    return runner.read_epochs(spark, emitted, RUNNING_TOTAL_SCHEMA)


TIMED_RUNNING_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks)
SELECT uri, partition, "offset", record_time, (sum(coalesce(number, 0)) OVER (
  PARTITION BY uri ORDER BY record_time, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_total
FROM c
"""


def click_count_so_far(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """Number of click rows received so far, as one running count over the table read as a stream."""
    stream = stream_table(spark, data_dir, "web_clicks").groupBy().agg(F.count(F.lit(1)).alias("row_count"))
    return runner.materialize(spark, stream, "click-count", "complete", target=target)


CLICK_COUNT_SQL = """
SELECT count(*)::BIGINT AS row_count FROM web_clicks
"""


# --- windows ------------------------------------------------------------------


def uri_window_totals(clicks: DataFrame, size_seconds: int, step_seconds: int | None = None) -> DataFrame:
    """Per uri and window: click_count and number_total; batch or stream."""
    return windowed_agg(clicks, "record_time", size_seconds, ["uri"], count_and_total("number"), step_seconds)


def tumbling_uri_totals(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """Per-uri click counts and number totals in 10-second tumbling windows, as a stream.

    No watermark is set, so late clicks still count in their own window; the
    keyed result is maintained in update mode.
    """
    clicks = distinct_records(stream_table(spark, data_dir, "web_clicks"))
    return runner.materialize(spark, uri_window_totals(clicks, 10), "tumbling-uri-totals", "update", keys=["uri", "window_start"], target=target)


TUMBLING_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks)
SELECT uri, time_bucket(INTERVAL 10 SECOND, record_time) AS window_start,
       time_bucket(INTERVAL 10 SECOND, record_time) + INTERVAL 10 SECOND AS window_end,
       count(*)::BIGINT AS click_count, coalesce(sum(number), 0)::BIGINT AS number_total
FROM c GROUP BY 1, 2, 3
"""


def hopping_uri_totals(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """Per-uri totals over 60-second windows starting every 10 seconds, as a stream."""
    clicks = distinct_records(stream_table(spark, data_dir, "web_clicks"))
    return runner.materialize(spark, uri_window_totals(clicks, 60, 10), "hopping-uri-totals", "update", keys=["uri", "window_start"], target=target)


HOPPING_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks),
w AS (SELECT c.*, time_bucket(INTERVAL 10 SECOND, record_time) - k * INTERVAL 10 SECOND AS window_start
      FROM c, range(6) r(k))
SELECT uri, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*)::BIGINT AS click_count, coalesce(sum(number), 0)::BIGINT AS number_total
FROM w GROUP BY 1, 2, 3
"""


def uri_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Sessions per uri, a new one starting after a gap of more than five minutes."""
    clicks = _distinct_clicks(spark, data_dir).select("uri", "record_time", "number")
    return sessions(clicks, ["uri"], "record_time", gap_seconds, "number", time_slice("record_time", URI_SLICE_SECONDS))


URI_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks),
g AS (SELECT uri, record_time, number,
  CASE WHEN lag(record_time) OVER (PARTITION BY uri ORDER BY record_time) IS NULL
         OR record_time - lag(record_time) OVER (PARTITION BY uri ORDER BY record_time) > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new
  FROM c),
s AS (SELECT *, sum(new) OVER (PARTITION BY uri ORDER BY record_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT uri, min(record_time) AS session_start, max(record_time) AS session_end, count(*)::BIGINT AS click_count,
       coalesce(sum(number), 0)::BIGINT AS number_total
FROM s GROUP BY uri, sid
"""


SESSION_SCHEMA = T.StructType(
    [T.StructField("uri", T.StringType()), T.StructField("session_start", T.TimestampType()), T.StructField("session_end", T.TimestampType()), T.StructField("click_count", T.LongType()), T.StructField("number_total", T.LongType())]
)


def uri_sessions_stream(spark: SparkSession, data_dir: str, gap_seconds: int = 300, target: runner.StreamTarget | None = None) -> DataFrame:
    """Sessions per uri kept by a stream.

    Each micro-batch finds the sessions among its own clicks, in slices of time, so a hot uri is spread over tasks. Where
    sessions of different batches meet, also through late clicks, they become one when the table is read.
    """
    target = target or runner.StreamTarget.fresh(spark, "uri-sessions")
    table = PartialTable(target.output, SESSION_SCHEMA, lambda parts: merge_sessions(parts, ["uri"], gap_seconds))
    clicks = distinct_records(stream_table(spark, data_dir, "web_clicks")).select("uri", "record_time", "number")

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        table.add(sessions(batch, ["uri"], "record_time", gap_seconds, "number", time_slice("record_time", URI_SLICE_SECONDS)), epoch)

    runner.finish(runner.start_epochs(clicks, target.checkpoint, write_epoch))
    return table.read(spark)


def current_window_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uri's number total in the newest 10-second window holding its latest click."""
    return current_window_value(_distinct_clicks(spark, data_dir), "uri", "record_time", 10, "number", alias="number_total")


CURRENT_WINDOW_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks),
l AS (SELECT uri, time_bucket(INTERVAL 10 SECOND, max(record_time)) AS window_start FROM c GROUP BY 1)
SELECT l.uri, l.window_start, coalesce(sum(c.number), 0)::BIGINT AS number_total
FROM l JOIN c ON c.uri = l.uri AND time_bucket(INTERVAL 10 SECOND, c.record_time) = l.window_start
GROUP BY 1, 2
"""


def recent_window_totals(clicks: DataFrame, ttl_seconds: int = 600, size_seconds: int = 60, step_seconds: int = 10) -> DataFrame:
    """Hopping per-uri totals on a stream whose window state expires.

    The watermark trails the newest click by the time-to-live plus one window
    length, so every click of a window that is still within the time-to-live
    is counted, while state of older windows is evicted.
    """
    bounded = clicks.withWatermark("record_time", f"{ttl_seconds + size_seconds} seconds")
    return uri_window_totals(distinct_records(bounded, within_watermark=True), size_seconds, step_seconds)


def recent_hopping_totals(spark: SparkSession, data_dir: str, ttl_seconds: int = 600, target: runner.StreamTarget | None = None) -> DataFrame:
    """Hopping per-uri totals with windows older than ten minutes forgotten."""
    stream = recent_window_totals(stream_table(spark, data_dir, "web_clicks"), ttl_seconds)
    table = runner.materialize(spark, stream, "recent-hopping-totals", "update", keys=["uri", "window_start"], target=target)
    newest_us = _clicks(spark, data_dir).agg(F.unix_micros(F.max("record_time"))).first()[0]
    if newest_us is None:
        return table.limit(0)
    return expire_windows(table, F.timestamp_micros(F.lit(newest_us)), ttl_seconds)


RECENT_HOPPING_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks),
w AS (SELECT c.*, time_bucket(INTERVAL 10 SECOND, record_time) - k * INTERVAL 10 SECOND AS window_start FROM c, range(6) r(k)),
a AS (SELECT uri, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*)::BIGINT AS click_count, coalesce(sum(number), 0)::BIGINT AS number_total FROM w GROUP BY 1, 2, 3)
SELECT * FROM a WHERE window_end > (SELECT max(record_time) FROM web_clicks) - INTERVAL 10 MINUTE
"""


def top_numbers(clicks: DataFrame, k: int = 5, size_seconds: int = 30) -> DataFrame:
    """The k largest numbers per uri and tumbling window, equal values kept."""
    windowed = assign_window(clicks.select("uri", "record_time", "number"), "record_time", size_seconds)
    top = topk_values(windowed, ["uri", "window_start"], "number", k)
    return top.select("uri", "window_start", F.col("rank").cast("int").alias("rank"), "number")


def top_numbers_per_uri(spark: SparkSession, data_dir: str, k: int = 5, size_seconds: int = 30, target: runner.StreamTarget | None = None) -> DataFrame:
    """Five largest click numbers per uri in each 30-second window, kept by a stream.

    Each micro-batch keeps the k largest of its own numbers per uri and window, and the largest of these are the answer.
    """
    target = target or runner.StreamTarget.fresh(spark, "top-numbers")
    schema = T.StructType([T.StructField("uri", T.StringType()), T.StructField("window_start", T.TimestampType()), T.StructField("rank", T.IntegerType()), T.StructField("number", T.IntegerType())])

    def largest(rows: DataFrame) -> DataFrame:
        top = topk_values(rows.drop("rank"), ["uri", "window_start"], "number", k)
        return top.select("uri", "window_start", F.col("rank").cast("int").alias("rank"), "number")

    table = PartialTable(target.output, schema, largest)
    clicks = distinct_records(stream_table(spark, data_dir, "web_clicks"))
    windowed = assign_window(clicks.select("partition", "offset", "uri", "record_time", "number"), "record_time", size_seconds)
    runner.finish(runner.start_epochs(windowed.select("uri", "window_start", "number"), target.checkpoint, lambda batch, epoch: table.add(largest(batch), epoch)))
    return table.read(spark)


def top_numbers_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same top five per uri and window computed in one batch job."""
    return top_numbers(_distinct_clicks(spark, data_dir))


TOP_NUMBERS_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") * FROM web_clicks WHERE number IS NOT NULL)
SELECT uri, window_start, rank::INTEGER AS rank, number FROM (
  SELECT uri, time_bucket(INTERVAL 30 SECOND, record_time) AS window_start, number,
         row_number() OVER (PARTITION BY uri, time_bucket(INTERVAL 30 SECOND, record_time) ORDER BY number DESC) AS rank
  FROM c) WHERE rank <= 5
"""


# --- click topic: payloads, drift and joins -----------------------------------


def _payload_records(log: DataFrame, topic: str, lateness: str | None) -> DataFrame:
    rows = log.where(F.col("topic") == topic).select("partition", "offset", "timestamp", utf8_text("value").alias("payload"))
    if lateness is None:
        return distinct_records(rows)
    # Copies of a record have its time, so an identity can be forgotten once the watermark has passed it.
    return distinct_records(rows.withWatermark("timestamp", lateness), ["partition", "offset", "timestamp"])


def click_topic_records(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Distinct click records of the log with the payload as text; on a stream, ``lateness`` sets a watermark."""
    return _payload_records(log, CLICK_TOPIC, lateness)


def quarantine_click_status(records: DataFrame) -> DataFrame:
    """Classify click records as accepted, malformed or incomplete, with the missing keys."""
    missing = missing_required_keys("payload", ["uri", "timestamp", "number"], {"email": ["email", "user_email"]})
    status = F.when(~is_json_object("payload"), F.lit("malformed")).when(missing.isNotNull(), F.lit("incomplete")).otherwise(F.lit("accepted"))
    return records.withColumn("status", status).withColumn("missing_keys", F.when(status == "incomplete", missing))


def quarantine_click_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split click records into accepted and quarantined (malformed or incomplete) folders.

    Bad input never stops the job: every record gets a status. Accepted
    records go to a table, the rest with their reason to a quarantine folder;
    the returned rows list the status of every record.
    """
    classified = quarantine_click_status(click_topic_records(read_table(spark, data_dir, "topic_log"))).persist()
    base = runner.StreamTarget.fresh(spark, "click-quarantine").output
    accepted = classified.where(F.col("status") == "accepted")
    decoded = accepted.select("partition", "offset", F.col("timestamp").alias("record_time"), decode_object("payload", CLICK_PAYLOAD_SCHEMA).alias("r"))
    decoded = decoded.select("partition", "offset", "record_time", "r.*")
    decoded.write.mode("errorifexists").parquet(f"{base}/accepted")
    classified.where(F.col("status") != "accepted").select("partition", "offset", "timestamp", "payload", "status", "missing_keys").write.mode("errorifexists").parquet(f"{base}/quarantine")
    classified.unpersist()
    accepted_ids = spark.read.parquet(f"{base}/accepted").select("partition", "offset", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("missing_keys"))
    rejected = spark.read.parquet(f"{base}/quarantine").select("partition", "offset", "status", "missing_keys")
    return accepted_ids.unionByName(rejected)


QUARANTINE_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", decode(value) AS v FROM topic_log WHERE topic = 'web.clicks'),
k AS (SELECT partition, "offset", CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN json_keys(v) END AS keys FROM r),
m AS (SELECT partition, "offset", keys,
  array_to_string(list_sort(list_filter([
     CASE WHEN NOT (list_contains(keys, 'email') OR list_contains(keys, 'user_email')) THEN 'email' END,
     CASE WHEN NOT list_contains(keys, 'number') THEN 'number' END,
     CASE WHEN NOT list_contains(keys, 'timestamp') THEN 'timestamp' END,
     CASE WHEN NOT list_contains(keys, 'uri') THEN 'uri' END], lambda x: x IS NOT NULL)), ',') AS missing FROM k)
SELECT partition, "offset",
  CASE WHEN keys IS NULL THEN 'malformed' WHEN missing <> '' THEN 'incomplete' ELSE 'accepted' END AS status,
  CASE WHEN keys IS NOT NULL AND missing <> '' THEN missing END AS missing_keys
FROM m
"""


def click_schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct set of payload keys per partition, with count and offset and time range."""
    records = click_topic_records(read_table(spark, data_dir, "topic_log"))
    keyed = records.select("partition", "offset", "timestamp", sorted_key_set("payload").alias("key_set")).where(F.col("key_set").isNotNull())
    return keyed.groupBy("partition", "key_set").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


DRIFT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS v FROM topic_log WHERE topic = 'web.clicks')
SELECT partition, array_to_string(list_sort(json_keys(v)), ',') AS key_set, count(*)::BIGINT AS record_count,
  min("offset") AS first_offset, max("offset") AS last_offset, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' GROUP BY 1, 2
"""


def reconcile_click_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode click records reading email and its later name user_email as one field."""
    records = click_topic_records(read_table(spark, data_dir, "topic_log")).where(is_json_object("payload"))
    r = decode_object(F.col("payload"), CLICK_PAYLOAD_SCHEMA)
    return records.select("partition", "offset", F.coalesce(r["email"], r["user_email"]).alias("email"), r["uri"].alias("uri"), r["number"].alias("number"))


RECONCILED_EMAIL_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", decode(value) AS v FROM topic_log WHERE topic = 'web.clicks')
SELECT partition, "offset", coalesce(json_extract_string(v, '$.email'), json_extract_string(v, '$.user_email')) AS email,
  json_extract_string(v, '$.uri') AS uri, TRY_CAST(json_extract(v, '$.number') AS INTEGER) AS number
FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
"""


def email_user(payload: Column) -> Column:
    """User of a decoded click: the part of ``email``, or of ``user_email`` without it, before '@', trimmed, lower case."""
    return F.lower(F.trim(F.substring_index(F.coalesce(payload["email"], payload["user_email"]), "@", 1)))


def click_users(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Click records with their user: the part of the email before '@', trimmed, lower case."""
    records = click_topic_records(log, lateness).where(is_json_object("payload"))
    r = decode_object(F.col("payload"), CLICK_PAYLOAD_SCHEMA)
    return records.select(F.col("partition").alias("click_partition"), F.col("offset").alias("click_offset"), F.col("timestamp").alias("click_time"), email_user(r).alias("user"))


def purchase_users(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Purchase records with their user: the username, trimmed, lower case."""
    records = _payload_records(log, PURCHASE_TOPIC, lateness).where(is_json_object("payload"))
    r = decode_object(F.col("payload"), PURCHASE_PAYLOAD_SCHEMA)
    return records.select(F.col("partition").alias("purchase_partition"), F.col("offset").alias("purchase_offset"), F.col("timestamp").alias("purchase_time"), F.lower(F.trim(r["username"])).alias("user"))


def join_within(clicks: DataFrame, purchases: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Left outer join of clicks to same-user purchases at most ``within_seconds`` later.

    The join key adds a time bucket of the bound's length: a click in bucket b
    can only match purchases in buckets b and b+1, so each purchase is offered
    to its own bucket and the one before. A busy user is thereby spread over
    time buckets instead of one task, and each pair still matches once.
    """
    b_us = int(within_seconds) * 1_000_000
    c = clicks.withColumn("__bucket", F.floor(F.unix_micros("click_time") / b_us))
    p_bucket = F.floor(F.unix_micros("purchase_time") / b_us)
    p = purchases.where(F.col("user").isNotNull()).withColumnRenamed("user", "__puser")
    p = p.withColumn("__pbucket", F.explode(F.array(p_bucket, p_bucket - 1)))
    cond = (c["user"] == p["__puser"]) & (c["__bucket"] == p["__pbucket"]) & interval_condition(c["click_time"], p["purchase_time"], within_seconds)
    return c.join(p, cond, "left")


def click_purchase_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks joined to purchases by the same user within one hour after the click."""
    log = read_table(spark, data_dir, "topic_log")
    joined = join_within(click_users(log), purchase_users(log), 3600)
    return joined.select("click_partition", "click_offset", "purchase_partition", "purchase_offset")


def click_purchase_stream_join(clicks: DataFrame, purchases: DataFrame, within_seconds: int = 3600, lateness_seconds: int = 3600) -> DataFrame:
    """Streaming form of the one-hour join: watermarks on both sides bound the join state.

    Purchases older than the click side's watermark can no longer match, so
    the state is dropped, and a click without a match is emitted (with null
    purchase fields) once its hour has passed the watermark.
    """
    late = f"{lateness_seconds} seconds"
    joined = join_within(clicks.withWatermark("click_time", late), purchases.withWatermark("purchase_time", late), within_seconds)
    return joined.select("click_partition", "click_offset", "purchase_partition", "purchase_offset")


def click_purchase_within_hour_stream(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """The one-hour click and purchase join kept running as a stream, clicks without a purchase included.

    Clicks may be ten and purchases twenty seconds late. A click without a purchase is reported once its hour has passed on
    both topics. On a quiet topic time stands still; a record without a value moves it on and is nothing else.
    """
    log = stream_table(spark, data_dir, "topic_log")
    joined = join_within(click_users(log, "10 seconds"), purchase_users(log, "20 seconds"))
    joined = joined.select("click_partition", "click_offset", "click_time", "purchase_partition", "purchase_offset", "purchase_time")
    return runner.materialize(spark, joined, "click-purchase-hour", "append", target=target)


_CLICK_PURCHASE_HOUR = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS v FROM topic_log WHERE topic = 'web.clicks'),
cu AS (SELECT partition AS click_partition, "offset" AS click_offset, "timestamp" AS click_time,
   lower(trim(split_part(coalesce(json_extract_string(v, '$.email'), json_extract_string(v, '$.user_email')), '@', 1))) AS usr
   FROM c WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
p AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS v FROM topic_log WHERE topic = 'shop.purchases'),
pu AS (SELECT partition AS purchase_partition, "offset" AS purchase_offset, "timestamp" AS purchase_time,
   lower(trim(json_extract_string(v, '$.username'))) AS usr FROM p WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT')
SELECT {columns}
FROM cu LEFT JOIN pu ON cu.usr = pu.usr AND pu.purchase_time >= cu.click_time AND pu.purchase_time <= cu.click_time + INTERVAL 1 HOUR
"""

CLICK_PURCHASE_HOUR_SQL = _CLICK_PURCHASE_HOUR.format(columns="click_partition, click_offset, purchase_partition, purchase_offset")
TIMED_CLICK_PURCHASE_HOUR_SQL = _CLICK_PURCHASE_HOUR.format(columns="click_partition, click_offset, click_time, purchase_partition, purchase_offset, purchase_time")


def click_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (click, purchase) pair of the same user, at any times.

    A busy user yields the product of their clicks and purchases; users with
    very many pairs are salted so their pairs are produced by many tasks
    instead of one. Both sides are decoded once and written as compact tables
    in the shared folder, so the per-user counting passes and the join read
    three narrow columns instead of decoding every payload again.
    """
    log = read_table(spark, data_dir, "topic_log")
    base = runner.StreamTarget.fresh(spark, "click-purchase-pairs").output
    click_users(log).where(F.col("user").isNotNull()).select("user", "click_partition", "click_offset").write.parquet(f"{base}/clicks")
    purchase_users(log).where(F.col("user").isNotNull()).select("user", "purchase_partition", "purchase_offset").write.parquet(f"{base}/purchases")
    clicks = spark.read.parquet(f"{base}/clicks")
    purchases = spark.read.parquet(f"{base}/purchases")
    return skew_salted_join(clicks, purchases, "user").select("user", "click_partition", "click_offset", "purchase_partition", "purchase_offset")


def click_purchase_pairs_stream(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """The click/purchase pairs produced by an unbounded stream-stream join.

    Both topics are read as streams from the first record; every click is
    kept in state to meet later purchases and every purchase to meet later
    clicks, so the state grows with both streams by definition.
    """
    clicks = click_users(stream_table(spark, data_dir, "topic_log")).where(F.col("user").isNotNull()).select("user", "click_partition", "click_offset")
    purchases = purchase_users(stream_table(spark, data_dir, "topic_log")).where(F.col("user").isNotNull()).select("user", "purchase_partition", "purchase_offset")
    pairs = join_streams(clicks, purchases, "user").select("user", "click_partition", "click_offset", "purchase_partition", "purchase_offset")
    return runner.materialize(spark, pairs, "click-purchase-pairs", "append", target=target)


CLICK_PURCHASE_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", decode(value) AS v FROM topic_log WHERE topic = 'web.clicks'),
cu AS (SELECT partition AS click_partition, "offset" AS click_offset,
   lower(trim(split_part(coalesce(json_extract_string(v, '$.email'), json_extract_string(v, '$.user_email')), '@', 1))) AS usr
   FROM c WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
p AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", decode(value) AS v FROM topic_log WHERE topic = 'shop.purchases'),
pu AS (SELECT partition AS purchase_partition, "offset" AS purchase_offset, lower(trim(json_extract_string(v, '$.username'))) AS usr
   FROM p WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT')
SELECT cu.usr AS "user", click_partition, click_offset, purchase_partition, purchase_offset FROM cu JOIN pu ON cu.usr = pu.usr
"""

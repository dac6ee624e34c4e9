"""Transit status: stations, platform occupancy, riders, weather and the status board.

Inputs: ``station_stops`` (the stop list; two stops per station and line,
colour flags red/blue/green), ``train_arrivals`` (arrival feed), and
``turnstile_entries`` (rider feed), plus the weather topic of the archived log
and the ridership seed and curve.

Occupancy is a fold over arrivals: an arrival first clears the platform the
train left, then fills the platform it reached. Each arrival is split into a
*clear* step (0) and a *set* step (1); the state of a platform is then simply
the value of its latest step by (timestamp, partition, offset, step), which
``max_by`` computes as a partial aggregate, independent of arrival order in
the file and without any per-key sequential state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.payloads import decode_object, is_json_object, utf8_text
from rillet.functions.text import first_true_label, readable_status, slug, truncated_number_label
from rillet.operators.joins import keep_known_keys
from rillet.operators.records import distinct_records
from rillet.operators.sequences import millis_slice, previous_in_order
from rillet.sources.tables import read_table, stream_table
from rillet.streaming import runner

WEATHER_TOPIC = "transit.weather"
ARRIVALS_TOPIC_PREFIX = "transit.station.arrivals."

# Line of a stop: the first true colour flag in this order.
LINE_FLAGS = [("red", "red"), ("blue", "blue"), ("green", "green")]

# Weather shown before any reading has arrived.
DEFAULT_TEMPERATURE = 70.0
DEFAULT_STATUS = "sunny"

WEATHER_PAYLOAD_SCHEMA = T.StructType([T.StructField("temperature", T.FloatType()), T.StructField("status", T.StringType())])
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

# Slice length for per-train ordered computations: one minute of event time.
TRAIN_SLICE_SECONDS = 60


def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_stops")


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, data_dir, "train_arrivals"))


# --- stops and stations --------------------------------------------------------


def stop_lines(stops: DataFrame) -> DataFrame:
    """Stops with their line from the colour flags; stops with no colour are dropped."""
    return stops.withColumn("line", first_true_label(LINE_FLAGS)).where(F.col("line").isNotNull())


def stop_lines_from_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coloured stop with its line."""
    return stop_lines(_stops(spark, data_dir)).select("stop_id", "station_id", "line")


STOP_LINES_SQL = """
SELECT stop_id, station_id, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line
FROM station_stops WHERE red OR blue OR green
"""


def station_rows(stops: DataFrame, keys: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """One row per station: name, order and line of its highest coloured stop; batch or stream.

    Keyed by ``station_id`` alone, a station on two lines keeps only the line
    of its highest stop; ``keys=("station_id", "line")`` keeps one row per line.
    """
    lined = stop_lines(stops)
    latest = lined.groupBy(*keys).agg(F.max_by(F.struct("station_name", "order", "line"), F.col("stop_id")).alias("s"))
    return latest.select("station_id", F.col("s.station_name").alias("station_name"), F.col("s.order").alias("order"), F.col("s.line").alias("line"))


def station_dimension(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """The station table, built by a stream over stop rows and kept as a keyed table."""
    stations = station_rows(stream_table(spark, data_dir, "station_stops"))
    return runner.materialize(spark, stations, "station-dimension", "update", keys=["station_id"], target=target)


STATION_DIMENSION_SQL = """
WITH l AS (SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' END AS line FROM station_stops WHERE red OR blue OR green)
SELECT station_id, station_name, "order", line FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY stop_id DESC) AS rn FROM l) WHERE rn = 1
"""


def station_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine-friendly slug of each (station_id, station_name)."""
    names = _stops(spark, data_dir).select("station_id", "station_name").distinct()
    return names.withColumn("slug", slug("station_name"))


STATION_SLUGS_SQL = """
SELECT DISTINCT station_id, station_name,
  replace(replace(replace(replace(lower(station_name), '/', '_and_'), ' ', '_'), '-', '_'), '''', '') AS slug
FROM station_stops
"""


def route_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's position on each of its lines and its neighbouring stations.

    A route is a fixed, small dimension (a few hundred stations per line), so
    numbering it with a window per line is a single small task per line.
    """
    stops = _stops(spark, data_dir)
    per_line = stops.select(
        "station_id",
        "order",
        F.explode(F.array_compact(F.array(*[F.when(F.col(c), F.lit(label)) for c, label in LINE_FLAGS]))).alias("line"),
    )
    ordered = per_line.where(F.col("order").isNotNull()).groupBy("line", "station_id").agg(F.min("order").alias("order"))
    w = Window.partitionBy("line").orderBy("order", "station_id")
    return ordered.select(
        "line",
        "station_id",
        F.row_number().over(w).cast("int").alias("position"),
        F.lag("station_id").over(w).alias("prev_station_id"),
        F.lead("station_id").over(w).alias("next_station_id"),
    )


ROUTE_NEIGHBOURS_SQL = """
WITH l AS (
  SELECT station_id, "order", 'red' AS line FROM station_stops WHERE red
  UNION ALL SELECT station_id, "order", 'blue' FROM station_stops WHERE blue
  UNION ALL SELECT station_id, "order", 'green' FROM station_stops WHERE green),
o AS (SELECT line, station_id, min("order") AS o FROM l WHERE "order" IS NOT NULL GROUP BY 1, 2)
SELECT line, station_id, (row_number() OVER w)::INTEGER AS position, lag(station_id) OVER w AS prev_station_id,
       lead(station_id) OVER w AS next_station_id
FROM o WINDOW w AS (PARTITION BY line ORDER BY o, station_id)
"""


# --- arrivals -------------------------------------------------------------------


def known_station_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals at stations the stop list knows (repeats kept, never multiplied)."""
    arrivals = read_table(spark, data_dir, "train_arrivals")
    return keep_known_keys(arrivals, _stops(spark, data_dir), "station_id")


KNOWN_ARRIVALS_SQL = """
SELECT * FROM train_arrivals WHERE station_id IN (SELECT station_id FROM station_stops)
"""


def train_previous_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival with the train's previous station and direction (null on first sight)."""
    arrivals = _arrivals(spark, data_dir).select("partition", "offset", "timestamp", "train_id", "station_id", "direction")
    out = previous_in_order(arrivals, ["train_id"], ARRIVAL_ORDER, ["station_id", "direction"], millis_slice("timestamp", TRAIN_SLICE_SECONDS))
    return out.select("partition", "offset", "train_id", "station_id", "direction", "prev_station_id", "prev_direction")


PREVIOUS_POSITION_SQL = """
WITH a AS (SELECT DISTINCT ON (partition, "offset") * FROM train_arrivals)
SELECT partition, "offset", train_id, station_id, direction,
  lag(station_id) OVER w AS prev_station_id, lag(direction) OVER w AS prev_direction
FROM a WINDOW w AS (PARTITION BY train_id ORDER BY "timestamp", partition, "offset")
"""


def route_arrivals(arrivals: DataFrame) -> DataFrame:
    """Each arrival with its destination topic, named from its station."""
    return arrivals.select(
        F.concat(F.lit(ARRIVALS_TOPIC_PREFIX), F.col("station_id").cast("string")).alias("topic"),
        "partition",
        "offset",
        "station_id",
        "train_id",
        "direction",
    )


def write_routed(routed: DataFrame, path: str) -> None:
    """Write routed rows into one folder per destination topic, in as many files as their size needs."""
    routed.hint("rebalance", "topic").write.mode("errorifexists").partitionBy("topic").parquet(path)


def arrivals_by_station_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival routed to a destination named from its station, written one folder per destination."""
    routed = route_arrivals(read_table(spark, data_dir, "train_arrivals"))
    write_routed(routed, runner.StreamTarget.fresh(spark, "arrivals-by-station").output)
    return routed


ARRIVALS_BY_TOPIC_SQL = """
SELECT 'transit.station.arrivals.' || station_id::VARCHAR AS topic, partition, "offset", station_id, train_id, direction FROM train_arrivals
"""


def arrivals_per_station_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and distinct trains per (station, line), with the station's name."""
    arrivals = _arrivals(spark, data_dir)
    counts = arrivals.groupBy("station_id", "line").agg(F.count(F.lit(1)).alias("arrivals"), F.count_distinct("train_id").alias("trains"))
    names = _stops(spark, data_dir).groupBy("station_id").agg(F.max_by("station_name", "stop_id").alias("station_name"))
    joined = counts.join(names, "station_id", "left")
    return joined.select("station_id", "line", "station_name", "arrivals", "trains")


ARRIVALS_PER_STATION_SQL = """
WITH a AS (SELECT DISTINCT ON (partition, "offset") * FROM train_arrivals),
n AS (SELECT station_id, arg_max(station_name, stop_id) AS station_name FROM station_stops GROUP BY 1)
SELECT a.station_id, a.line, n.station_name, count(*)::BIGINT AS arrivals, count(DISTINCT a.train_id)::BIGINT AS trains
FROM a LEFT JOIN n USING (station_id) GROUP BY 1, 2, 3
"""


def status_counts(arrivals: DataFrame) -> DataFrame:
    """Arrivals per train status in hourly tumbling windows of arrival time; batch or stream."""
    timed = arrivals.withColumn("arrived_at", F.timestamp_millis("timestamp"))
    w = F.window("arrived_at", "1 hour")
    out = timed.groupBy(w.alias("w"), "train_status").agg(F.count(F.lit(1)).alias("arrivals"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "train_status", "arrivals")


def hourly_train_status_counts(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """Arrivals per train status and hour, kept by a stream over the arrival feed (update mode).

    Redelivered arrivals are dropped in state; late arrivals still count in
    their own hour, as no watermark is set.
    """
    arrivals = distinct_records(stream_table(spark, data_dir, "train_arrivals"))
    return runner.materialize(spark, status_counts(arrivals), "train-status-hours", "update", keys=["window_start", "train_status"], target=target)


TRAIN_STATUS_HOURS_SQL = """
WITH a AS (SELECT DISTINCT ON (partition, "offset") * FROM train_arrivals)
SELECT time_bucket(INTERVAL 1 HOUR, epoch_ms("timestamp")) AS window_start,
       time_bucket(INTERVAL 1 HOUR, epoch_ms("timestamp")) + INTERVAL 1 HOUR AS window_end,
       train_status, count(*)::BIGINT AS arrivals
FROM a GROUP BY 1, 2, 3
"""


# --- platform occupancy ------------------------------------------------------------


def platform_direction(d: Column) -> Column:
    """Any direction other than 'a' counts as 'b'."""
    return F.when(d == "a", F.lit("a")).otherwise(F.lit("b"))


def platform_steps(arrivals: DataFrame) -> DataFrame:
    """Split each arrival into a clear step (0) of the platform left and a set step (1)."""
    clear = F.when(
        F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull(),
        F.struct(
            F.col("prev_station_id").alias("station_id"),
            platform_direction(F.col("prev_direction")).alias("direction"),
            F.lit(0).alias("step"),
            F.lit(None).cast("string").alias("train_id"),
            F.lit(None).cast("string").alias("train_status"),
        ),
    )
    fill = F.struct(
        F.col("station_id").alias("station_id"),
        platform_direction(F.col("direction")).alias("direction"),
        F.lit(1).alias("step"),
        F.col("train_id").alias("train_id"),
        F.col("train_status").alias("train_status"),
    )
    steps = arrivals.select("line", *ARRIVAL_ORDER, F.explode(F.array_compact(F.array(clear, fill))).alias("s"))
    return steps.select("line", *ARRIVAL_ORDER, "s.*")


def fold_platforms(steps: DataFrame) -> DataFrame:
    """State of each platform after its latest step; batch or stream (update mode)."""
    latest = steps.groupBy("line", "station_id", "direction").agg(
        F.max_by(F.struct("train_id", "train_status"), F.struct(*ARRIVAL_ORDER, "step")).alias("state")
    )
    return latest.select("line", "station_id", "direction", F.col("state.train_id").alias("train_id"), F.col("state.train_status").alias("train_status"))


def occupancy(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Platform occupancy from distinct arrivals at known stations."""
    known = keep_known_keys(arrivals, stops, "station_id")
    platforms = fold_platforms(platform_steps(known))
    return keep_known_keys(platforms, stops, "station_id")


def platform_occupancy(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """Which train is at each platform after folding all arrivals, kept as a queryable table.

    The arrival feed is read as a stream; each arrival becomes a clear and a set step (a redelivered
    one repeats its steps, which changes nothing), and the latest step per
    platform is kept by an update-mode aggregate, so the table can be read
    while arrivals keep coming.
    """
    stops = _stops(spark, data_dir)
    arrivals = stream_table(spark, data_dir, "train_arrivals")
    steps = platform_steps(keep_known_keys(arrivals, stops, "station_id"))
    table = runner.materialize(spark, fold_platforms(steps), "platform-occupancy", "update", keys=["line", "station_id", "direction"], target=target)
    return keep_known_keys(table, stops, "station_id")


def platform_occupancy_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same platform table computed in one batch job."""
    return occupancy(_arrivals(spark, data_dir), _stops(spark, data_dir))


PLATFORM_OCCUPANCY_SQL = """
WITH a AS (SELECT DISTINCT ON (partition, "offset") * FROM train_arrivals WHERE station_id IN (SELECT station_id FROM station_stops)),
s AS (
  SELECT line, prev_station_id AS station_id, CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
         "timestamp", partition, "offset", 0 AS step, NULL::VARCHAR AS train_id, NULL::VARCHAR AS train_status
  FROM a WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
  UNION ALL
  SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END, "timestamp", partition, "offset", 1, train_id, train_status FROM a)
SELECT line, station_id, direction, train_id, train_status FROM (
  SELECT *, row_number() OVER (PARTITION BY line, station_id, direction ORDER BY "timestamp" DESC, partition DESC, "offset" DESC, step DESC) AS rn FROM s)
WHERE rn = 1 AND station_id IN (SELECT station_id FROM station_stops)
"""


# --- riders ------------------------------------------------------------------------


def rider_counts(turnstile: DataFrame) -> DataFrame:
    """Riders per station: each row counts its entries, or 1 when entries is null; batch or stream."""
    riders = F.coalesce(F.col("entries"), F.lit(1)).cast("bigint")
    return turnstile.groupBy("station_id").agg(F.sum(riders).alias("riders"))


def station_entries(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """Riders per station kept as a keyed table by a stream in update mode."""
    feed = distinct_records(stream_table(spark, data_dir, "turnstile_entries"))
    return runner.materialize(spark, rider_counts(feed), "station-entries", "update", keys=["station_id"], target=target)


STATION_ENTRIES_SQL = """
WITH t AS (SELECT DISTINCT ON (partition, "offset") * FROM turnstile_entries)
SELECT station_id, sum(coalesce(entries, 1))::BIGINT AS riders FROM t GROUP BY 1
"""


def turnstile_rider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rider a turnstile row counts (none for zero or negative entries)."""
    feed = distinct_records(read_table(spark, data_dir, "turnstile_entries"))
    n = F.coalesce(F.col("entries"), F.lit(1))
    riders = F.when(n >= 1, F.sequence(F.lit(1), n.cast("int")))
    return feed.select("partition", "offset", "timestamp", "station_id", F.explode(riders).alias("rider_no"))


RIDER_ROWS_SQL = """
WITH t AS (SELECT DISTINCT ON (partition, "offset") * FROM turnstile_entries)
SELECT partition, "offset", "timestamp", station_id, r::INTEGER AS rider_no
FROM t, LATERAL (SELECT unnest(range(1, coalesce(entries, 1) + 1)) AS r) WHERE coalesce(entries, 1) >= 1
"""


# --- weather -----------------------------------------------------------------------


def weather_readings(log: DataFrame, payload: T.StructType = WEATHER_PAYLOAD_SCHEMA) -> DataFrame:
    """Distinct weather records whose value is a JSON object, decoded with the ``payload`` schema."""
    rows = log.where(F.col("topic") == WEATHER_TOPIC).select("partition", "offset", "timestamp", utf8_text("value").alias("payload"))
    readings = distinct_records(rows).where(is_json_object("payload"))
    r = decode_object(F.col("payload"), payload)
    return readings.select("partition", "offset", "timestamp", r["temperature"].alias("temperature"), r["status"].alias("status"))


def latest_weather(readings: DataFrame) -> DataFrame:
    """One row: the latest reading, or the default weather when there is none.

    A global aggregate always yields exactly one row, so the default needs no
    separate branch on the driver.
    """
    agg = readings.agg(
        F.max_by(F.struct("temperature", "status"), F.struct(*ARRIVAL_ORDER)).alias("latest"),
        F.count(F.lit(1)).alias("n"),
    )
    none_yet = F.col("n") == 0
    return agg.select(
        F.when(none_yet, F.lit(DEFAULT_TEMPERATURE).cast("float")).otherwise(F.col("latest.temperature")).alias("temperature"),
        F.when(none_yet, F.lit(DEFAULT_STATUS)).otherwise(F.col("latest.status")).alias("status"),
    )


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest weather reading from the weather topic, or 70.0 and sunny."""
    return latest_weather(weather_readings(read_table(spark, data_dir, "topic_log")))


CURRENT_WEATHER_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS v FROM topic_log WHERE topic = 'transit.weather'),
o AS (SELECT * FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
l AS (SELECT TRY_CAST(json_extract(v, '$.temperature') AS FLOAT) AS temperature, json_extract_string(v, '$.status') AS status
      FROM o ORDER BY "timestamp" DESC, partition DESC, "offset" DESC LIMIT 1)
SELECT temperature, status FROM l
UNION ALL SELECT 70.0::FLOAT, 'sunny' WHERE NOT EXISTS (SELECT 1 FROM o)
"""


def weather_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of every reading: truncated temperature and readable status."""
    readings = weather_readings(read_table(spark, data_dir, "topic_log"))
    return readings.select("partition", "offset", truncated_number_label("temperature").alias("temperature_label"), readable_status("status").alias("status_label"))


WEATHER_LABELS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", decode(value) AS v FROM topic_log WHERE topic = 'transit.weather'),
o AS (SELECT partition, "offset", TRY_CAST(json_extract(v, '$.temperature') AS FLOAT) AS t, json_extract_string(v, '$.status') AS s
      FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT')
SELECT partition, "offset", coalesce(trunc(t)::BIGINT::VARCHAR, '---') AS temperature_label,
  coalesce(array_to_string(list_transform(string_split(replace(s, '_', ' '), ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' '), '---') AS status_label
FROM o
"""


# --- ridership baseline ---------------------------------------------------------------

# Day types and the seed column each one reads.
DAY_TYPE_COLUMNS = [("weekday", "avg_weekday_rides"), ("saturday", "avg_saturday_rides"), ("sunday", "avg_sunday_holiday_rides")]


def expected_riders(seed: DataFrame, curve: DataFrame) -> DataFrame:
    """Baseline riders per station, day type and hour.

    The seed row per station is the latest month (ties to the larger monthly
    total). The hourly curve has one row per hour 0-23 (hours are unique, and
    a repeated hour is refused), a proven bound of 24 rows, so it is turned
    into a literal array and exploded onto each station and day type instead
    of being cross-joined.
    """
    # Month text as MM/DD/YYYY (one-digit fields accepted); unparsable text sorts first instead of failing.
    month = F.try_to_timestamp(F.col("month_beginning"), F.lit("M/d/yyyy")).cast("date")
    latest = seed.groupBy("station_id").agg(
        F.max_by(F.struct(*[c for _, c in DAY_TYPE_COLUMNS]), F.struct(month, F.col("monthtotal"))).alias("s")
    )
    days = latest.select(
        "station_id",
        F.explode(F.array(*[F.struct(F.lit(d).alias("day_type"), F.col("s")[c].alias("avg")) for d, c in DAY_TYPE_COLUMNS])).alias("d"),
    )
    hours = curve.where((F.col("hour") >= 0) & (F.col("hour") <= 23)).select("hour", "ridership_ratio").collect()
    if len({h for h, _ in hours}) != len(hours):
        raise ValueError("ridership curve holds an hour twice")
    curve_array = F.array(*[F.struct(F.lit(int(h)).alias("hour"), F.lit(float(r)).alias("ratio")) for h, r in hours]) if hours else None
    if curve_array is None:
        return days.select("station_id", F.col("d.day_type").alias("day_type"), F.lit(None).cast("int").alias("hour"), F.lit(None).cast("bigint").alias("expected_riders")).limit(0)
    rows = days.select("station_id", "d.*", F.explode(curve_array).alias("c"))
    expected = F.floor(F.bround(F.col("avg"), 0) * F.col("c.ratio")).cast("bigint")
    return rows.select("station_id", "day_type", F.col("c.hour").alias("hour"), expected.alias("expected_riders"))


def expected_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline riders per station, day type and hour from the seed and the hourly curve."""
    return expected_riders(read_table(spark, data_dir, "ridership_seed"), read_table(spark, data_dir, "ridership_curve"))


EXPECTED_RIDERSHIP_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY strptime(month_beginning, '%m/%d/%Y') DESC, monthtotal DESC) AS rn
  FROM ridership_seed) WHERE rn = 1),
d AS (SELECT station_id, 'weekday' AS day_type, avg_weekday_rides AS a FROM s
  UNION ALL SELECT station_id, 'saturday', avg_saturday_rides FROM s
  UNION ALL SELECT station_id, 'sunday', avg_sunday_holiday_rides FROM s)
SELECT d.station_id, d.day_type, c.hour, floor(round_even(d.a, 0) * c.ridership_ratio)::BIGINT AS expected_riders
FROM d JOIN ridership_curve c ON c.hour BETWEEN 0 AND 23
"""


# --- status board ------------------------------------------------------------------


def status_board_from_tables(stations: DataFrame, platforms: DataFrame, riders: DataFrame) -> DataFrame:
    """Every station with the train at each platform of its line and riders so far (0 if none)."""
    trains = platforms.groupBy("line", "station_id").agg(
        F.max(F.when(F.col("direction") == "a", F.col("train_id"))).alias("train_a"),
        F.max(F.when(F.col("direction") == "b", F.col("train_id"))).alias("train_b"),
    )
    board = stations.join(trains, ["line", "station_id"], "left").join(riders, "station_id", "left")
    return board.select("line", "station_id", "station_name", "order", "train_a", "train_b", F.coalesce(F.col("riders"), F.lit(0).cast("bigint")).alias("riders"))


def status_board(spark: SparkSession, data_dir: str, tables: Sequence[runner.StreamTarget] | None = None) -> DataFrame:
    """The status board, served from three kept tables rather than the raw feeds.

    ``tables`` says where the streams of ``station_dimension``, ``platform_occupancy`` and ``station_entries`` keep them. Each stream
    first takes in what has arrived since its last run; without ``tables`` all three start anew.
    """
    stations, platforms, riders = tables or [runner.StreamTarget.fresh(spark, "status-board") for _ in range(3)]
    return status_board_from_tables(station_dimension(spark, data_dir, stations), platform_occupancy(spark, data_dir, platforms), station_entries(spark, data_dir, riders))


STATUS_BOARD_SQL = f"""
WITH st AS ({STATION_DIMENSION_SQL}),
pl AS ({PLATFORM_OCCUPANCY_SQL}),
ri AS ({STATION_ENTRIES_SQL})
SELECT st.line, st.station_id, st.station_name, st."order",
  (SELECT max(train_id) FROM pl WHERE pl.line = st.line AND pl.station_id = st.station_id AND pl.direction = 'a') AS train_a,
  (SELECT max(train_id) FROM pl WHERE pl.line = st.line AND pl.station_id = st.station_id AND pl.direction = 'b') AS train_b,
  coalesce((SELECT riders FROM ri WHERE ri.station_id = st.station_id), 0)::BIGINT AS riders
FROM st
"""

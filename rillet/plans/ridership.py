"""Ridership reports: riders by weather, riders against the baseline, and the loads of trains.

Inputs are the turnstile feed (``turnstile_entries``), the arrival feed (``train_arrivals``), the weather topic of the
archived log, and the ridership seed and curve. A turnstile row counts ``entries`` riders, or one when that is null;
redelivered rows count once. Hours and dates are UTC.

Two feeds meet by as-of joins over slices of time, so neither is ever sorted in one task. Riders of the same station, line
and millisecond are added up before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.timefmt import utc_date_of_millis, utc_hour_of_millis, utc_weekday_of_millis
from rillet.operators.records import distinct_records
from rillet.operators.sequences import with_latest
from rillet.plans.transit import ARRIVAL_ORDER, DEFAULT_STATUS, DEFAULT_TEMPERATURE, expected_riders, weather_readings
from rillet.sources.tables import read_table

IN_SERVICE = "in_service"
WEATHER_PAYLOAD = T.StructType([T.StructField("temperature", T.DoubleType()), T.StructField("status", T.StringType())])
#: Length of the slices in which feeds are joined: an hour for feeds as wholes, ten minutes for those of a station.
FEED_SLICE_MS = 3_600_000
STATION_SLICE_MS = 600_000


def _slices(length: int):
    return lambda time: F.floor(time / length)


def turnstile_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct turnstile rows with the number of ``riders`` they count."""
    feed = distinct_records(read_table(spark, data_dir, "turnstile_entries"))
    return feed.select("timestamp", "station_id", "line", F.coalesce("entries", F.lit(1)).cast("bigint").alias("riders"))


# --- weather ------------------------------------------------------------------


def riders_per_weather(riders: DataFrame, readings: DataFrame) -> DataFrame:
    """Turnstile rows, riders and temperatures per weather status.

    The weather of a row is the last reading at or before it: before the first one, the default weather.
    """
    moments = riders.groupBy((F.col("timestamp") * 1000).alias("time")).agg(F.count(F.lit(1)).alias("turnstile_rows"), F.sum("riders").alias("riders"))
    told = readings.select(F.unix_micros("timestamp").alias("time"), "partition", "offset", "temperature", "status")
    known = with_latest(moments, told, [], "time", ["temperature", "status"], _slices(FEED_SLICE_MS * 1000), order=["partition", "offset"], alias="weather")

    def in_force(field: str, default: object) -> Column:
        return F.when(F.col("weather").isNull(), F.lit(default)).otherwise(F.col("weather")[field])

    rows = known.select(in_force("status", DEFAULT_STATUS).alias("status"), in_force("temperature", DEFAULT_TEMPERATURE).alias("temperature"), "turnstile_rows", "riders")
    return rows.groupBy("status").agg(
        F.sum("turnstile_rows").alias("turnstile_rows"),
        F.sum("riders").alias("riders"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def ridership_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders pass the turnstiles in each kind of weather."""
    return riders_per_weather(turnstile_riders(spark, data_dir), weather_readings(read_table(spark, data_dir, "topic_log"), WEATHER_PAYLOAD))


RIDERS_PER_WEATHER_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp" AS t, decode(value) AS v FROM topic_log WHERE topic = 'transit.weather'),
w AS (SELECT t, lead(t) OVER (ORDER BY t, partition, "offset") AS until, TRY_CAST(json_extract(v, '$.temperature') AS DOUBLE) AS temperature, json_extract_string(v, '$.status') AS status
      FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
e AS (SELECT DISTINCT ON (partition, "offset") make_timestamptz("timestamp" * 1000) AS t, coalesce(entries, 1) AS riders FROM turnstile_entries),
j AS (SELECT e.riders, CASE WHEN w.t IS NULL THEN 'sunny' ELSE w.status END AS status, CASE WHEN w.t IS NULL THEN 70.0 ELSE w.temperature END AS temperature
      FROM e LEFT JOIN w ON w.t <= e.t AND (w.until IS NULL OR e.t < w.until))
SELECT status, count(*)::BIGINT AS turnstile_rows, sum(riders)::BIGINT AS riders, min(temperature)::DOUBLE AS min_temperature, max(temperature)::DOUBLE AS max_temperature
FROM j GROUP BY 1
"""


# --- baseline -----------------------------------------------------------------


def day_type(ms: str) -> Column:
    """'weekday', 'saturday' or 'sunday' of an epoch-millisecond time."""
    day = utc_weekday_of_millis(ms)
    return F.when(day == 5, "saturday").when(day == 6, "sunday").otherwise("weekday")


def observed_against_expected(riders: DataFrame, expected: DataFrame) -> DataFrame:
    """Every row of the expected grid with the mean riders observed per day of its type.

    A station without riders in an hour has 0, while a day type that the feed never covers has null.
    """
    dated = riders.select("station_id", day_type("timestamp").alias("day_type"), utc_hour_of_millis("timestamp").alias("hour"), utc_date_of_millis("timestamp").alias("date"), "riders")
    seen = dated.groupBy("station_id", "day_type", "hour").agg(F.sum("riders").alias("seen"))
    days = dated.select("day_type", "date").distinct().groupBy("day_type").agg(F.count(F.lit(1)).alias("days"))
    grid = expected.join(seen, ["station_id", "day_type", "hour"], "left").join(days, "day_type", "left")
    observed = F.coalesce("seen", F.lit(0)) / F.col("days")
    return grid.select("station_id", "day_type", "hour", "expected_riders", observed.alias("observed_riders"), F.when(F.col("expected_riders") != 0, observed / F.col("expected_riders")).alias("ratio"))


def ridership_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders observed at each station against its baseline, per day type and hour."""
    expected = expected_riders(read_table(spark, data_dir, "ridership_seed"), read_table(spark, data_dir, "ridership_curve"))
    return observed_against_expected(turnstile_riders(spark, data_dir), expected)


OBSERVED_AGAINST_EXPECTED_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY strptime(month_beginning, '%m/%d/%Y') DESC, monthtotal DESC) AS rn
  FROM ridership_seed) WHERE rn = 1),
d AS (SELECT station_id, 'weekday' AS day_type, avg_weekday_rides AS a FROM s
  UNION ALL SELECT station_id, 'saturday', avg_saturday_rides FROM s
  UNION ALL SELECT station_id, 'sunday', avg_sunday_holiday_rides FROM s),
x AS (SELECT d.station_id, d.day_type, c.hour, floor(round_even(d.a, 0) * c.ridership_ratio)::BIGINT AS expected_riders
  FROM d JOIN ridership_curve c ON c.hour BETWEEN 0 AND 23),
e AS (SELECT DISTINCT ON (partition, "offset") station_id, epoch_ms("timestamp") AS t, coalesce(entries, 1) AS riders FROM turnstile_entries),
o AS (SELECT station_id, riders, hour(t) AS hour, t::DATE AS day, CASE isodow(t) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END AS day_type FROM e),
n AS (SELECT day_type, count(DISTINCT day) AS days FROM o GROUP BY 1),
g AS (SELECT station_id, day_type, hour, sum(riders) AS seen FROM o GROUP BY 1, 2, 3)
SELECT x.station_id, x.day_type, x.hour, x.expected_riders, coalesce(g.seen, 0)::DOUBLE / n.days AS observed_riders,
  CASE WHEN x.expected_riders <> 0 THEN coalesce(g.seen, 0)::DOUBLE / n.days / x.expected_riders END AS ratio
FROM x LEFT JOIN g USING (station_id, day_type, hour) LEFT JOIN n USING (day_type)
"""


# --- train loads --------------------------------------------------------------


def boarded_trains(riders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Riders and waits per train; riders for whom no train comes are listed per line with a null ``train_id``.

    Riders board the first arrival at or after their time at their station and line. Seen backwards in time that is the
    latest one, so the as-of join runs on negated times.
    """
    waiting = riders.where("riders > 0").groupBy("station_id", "line", (-F.col("timestamp")).alias("time")).agg(F.sum("riders").alias("riders"))
    coming = arrivals.select("station_id", "line", (-F.col("timestamp")).alias("time"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"), "train_id")
    boarded = with_latest(waiting, coming, ["station_id", "line"], "time", ["train_id"], _slices(STATION_SLICE_MS), order=["p", "o"], alias="train")
    wait = F.col("train.time") - F.col("time")
    taken = boarded.select("line", F.col("train.train_id").alias("train_id"), "riders", (-wait).alias("wait"))
    counts = arrivals.select("line", "train_id", F.lit(1).alias("arrivals"), F.lit(0).alias("riders"), F.lit(None).cast("bigint").alias("wait"))
    both = counts.unionByName(taken.withColumn("arrivals", F.lit(0)))
    return both.groupBy("line", "train_id").agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum("riders").alias("riders"),
        (F.sum(F.col("riders") * F.col("wait")) / F.sum(F.when(F.col("wait").isNotNull(), F.col("riders"))) / 1000).alias("mean_wait_seconds"),
        (F.max("wait") / 1000).alias("longest_wait_seconds"),
    )


def train_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders each train picks up, and how long they waited for it."""
    arrivals = distinct_records(read_table(spark, data_dir, "train_arrivals").where(F.col("train_status") == IN_SERVICE))
    return boarded_trains(turnstile_riders(spark, data_dir), arrivals.select("station_id", "line", "train_id", *ARRIVAL_ORDER))


TRAIN_LOADS_SQL = """
WITH a AS (SELECT DISTINCT ON (partition, "offset") * FROM train_arrivals WHERE train_status = 'in_service'),
f AS (SELECT line, station_id, "timestamp" AS t, arg_min(train_id, (partition, "offset")) AS train_id FROM a GROUP BY 1, 2, 3),
e AS (SELECT DISTINCT ON (partition, "offset") line, station_id, "timestamp" AS t, coalesce(entries, 1) AS riders FROM turnstile_entries),
b AS (SELECT e.line, f.train_id, e.riders, f.t - e.t AS wait FROM (SELECT * FROM e WHERE riders > 0) e ASOF LEFT JOIN f ON e.line = f.line AND e.station_id = f.station_id AND e.t <= f.t),
u AS (SELECT line, train_id, 1 AS arrivals, 0 AS riders, NULL AS wait FROM a UNION ALL SELECT line, train_id, 0, riders, wait FROM b)
SELECT line, train_id, sum(arrivals)::BIGINT AS arrivals, sum(riders)::BIGINT AS riders,
  sum(riders * wait) / sum(riders) FILTER (wait IS NOT NULL) / 1000 AS mean_wait_seconds, max(wait) / 1000 AS longest_wait_seconds
FROM u GROUP BY 1, 2
"""

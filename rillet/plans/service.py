"""Train service reports from the arrival feed: waiting times at platforms, the roster of trains and journey times.

An arrival is one distinct (partition, offset) of ``train_arrivals``; times are epoch milliseconds in UTC. Order-dependent
answers are found per hour of a platform or line and then put together, so a busy platform or line is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import padded_id
from rillet.operators.joins import keep_known_keys
from rillet.operators.records import distinct_records
from rillet.operators.sequences import gap_summary, millis_slice, previous_in_order, running_sum
from rillet.plans.ridership import IN_SERVICE
from rillet.plans.transit import ARRIVAL_ORDER, platform_direction
from rillet.session import scratch_path
from rillet.sources.tables import read_table

SLICE_SECONDS = 3600


def waiting_times(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Arrivals and gaps between them per platform, with the station's name."""
    known = keep_known_keys(arrivals, stops, "station_id").withColumn("direction", platform_direction(F.col("direction")))
    gaps = gap_summary(known, ["line", "station_id", "direction"], "timestamp", millis_slice("timestamp", SLICE_SECONDS))
    names = stops.groupBy("station_id").agg(F.max_by("station_name", "stop_id").alias("station_name"))
    mean = F.when(F.col("rows") > 1, (F.col("last_time") - F.col("first_time")) / F.nullif(F.col("rows") - 1, F.lit(0)) / 1000)
    return gaps.join(names, "station_id").select(
        "line", "station_id", "direction", "station_name", F.col("rows").alias("arrivals"),
        mean.alias("mean_gap_seconds"), (F.col("longest_gap") / 1000).alias("longest_gap_seconds"), F.timestamp_millis("gap_start").alias("longest_gap_start"),
    )


def platform_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long riders wait at each platform between trains in service."""
    arrivals = distinct_records(read_table(spark, data_dir, "train_arrivals").where(F.col("train_status") == IN_SERVICE))
    return waiting_times(arrivals, read_table(spark, data_dir, "station_stops"))


WAITING_TIMES_SQL = """
WITH a AS (SELECT DISTINCT ON (partition, "offset") line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS direction, "timestamp" AS t
  FROM train_arrivals WHERE train_status = 'in_service' AND station_id IN (SELECT station_id FROM station_stops)),
g AS (SELECT *, lead(t) OVER (PARTITION BY line, station_id, direction ORDER BY t) - t AS gap FROM a),
n AS (SELECT station_id, arg_max(station_name, stop_id) AS station_name FROM station_stops GROUP BY 1)
SELECT line, station_id, direction, any_value(station_name) AS station_name, count(*)::BIGINT AS arrivals, avg(gap) / 1000 AS mean_gap_seconds,
  max(gap) / 1000 AS longest_gap_seconds, make_timestamptz(arg_max(t, (gap, -t)) FILTER (gap IS NOT NULL) * 1000) AS longest_gap_start
FROM g JOIN n USING (station_id) GROUP BY 1, 2, 3
"""


def roster(arrivals: DataFrame) -> DataFrame:
    """One row per train, numbered within its line in the order of first arrivals, with where it was last seen.

    A train's number is the count of trains that came before it, which is summed up per hour of first arrivals.
    """
    order = F.struct(*ARRIVAL_ORDER)
    trains = arrivals.groupBy("line", "train_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min(order).alias("first"),
        F.max_by(F.struct("timestamp", "station_id", "direction", "train_status"), order).alias("last"),
        F.lit(1).alias("one"),
    )
    numbered = running_sum(trains, ["line"], [F.col("first")], "one", millis_slice("first.timestamp", SLICE_SECONDS), alias="place")
    return numbered.select(
        "line", "train_id", padded_id("line", F.col("place") - 1).alias("fleet_id"), "arrivals",
        F.timestamp_millis("first.timestamp").alias("first_seen"), F.timestamp_millis("last.timestamp").alias("last_seen"), "last.station_id", "last.direction", "last.train_status",
    )


def fleet_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train of each line with a uniform fleet id and where it was last seen."""
    return roster(distinct_records(read_table(spark, data_dir, "train_arrivals")))


FLEET_ROSTER_SQL = """
WITH a AS (SELECT DISTINCT ON (partition, "offset") * FROM train_arrivals),
t AS (SELECT line, train_id, count(*)::BIGINT AS arrivals, min(("timestamp", partition, "offset")) AS f, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  arg_max(station_id, ("timestamp", partition, "offset")) AS station_id, arg_max(direction, ("timestamp", partition, "offset")) AS direction,
  arg_max(train_status, ("timestamp", partition, "offset")) AS train_status FROM a GROUP BY 1, 2)
SELECT line, train_id, upper(left(line, 1)) || 'L' || printf('%03d', row_number() OVER (PARTITION BY line ORDER BY f) - 1) AS fleet_id, arrivals,
  make_timestamptz(first_seen * 1000) AS first_seen, make_timestamptz(last_seen * 1000) AS last_seen, station_id, direction, train_status
FROM t
"""


def legs(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean seconds that trains in service take from one known station to the next, per line and direction."""
    rides = previous_in_order(arrivals, ["line", "train_id"], ARRIVAL_ORDER, ["timestamp", "station_id", "train_status"], millis_slice("timestamp", SLICE_SECONDS))
    rides = rides.where((F.col("train_status") == IN_SERVICE) & (F.col("prev_train_status") == IN_SERVICE) & (F.col("station_id") != F.col("prev_station_id")))
    rides = keep_known_keys(keep_known_keys(rides, stops, "station_id"), stops.select(F.col("station_id").alias("prev_station_id")), "prev_station_id")
    took = (F.avg(F.col("timestamp") - F.col("prev_timestamp")) / 1000).alias("seconds")
    return rides.groupBy("line", F.col("prev_station_id").alias("from_station_id"), F.col("station_id").alias("to_station_id")).agg(took)


def fastest_journeys(hops: DataFrame) -> DataFrame:
    """Least seconds between any two stations that hops (``from_station_id``, ``to_station_id``, ``seconds``) connect.

    Each step joins journeys end to end, which doubles the number of hops they may have, so a network of n stations takes
    log2(n) steps. The table has at most n squared rows, and is written between steps to keep plans short.
    """
    spark = hops.sparkSession

    def fastest(journeys: DataFrame) -> DataFrame:
        path = scratch_path(spark, "journeys")
        journeys.where("from_station_id <> to_station_id").groupBy("from_station_id", "to_station_id").agg(F.min("seconds").alias("seconds")).write.parquet(path)
        return spark.read.parquet(path)

    known = fastest(hops.select("from_station_id", "to_station_id", "seconds"))
    stations = known.select("from_station_id").union(known.select("to_station_id")).distinct().count()
    for _ in range(max(stations - 2, 0).bit_length()):
        onward = known.select(F.col("from_station_id").alias("change_id"), F.col("to_station_id").alias("end_id"), F.col("seconds").alias("more"))
        joined = known.join(onward, F.col("to_station_id") == F.col("change_id"))
        known = fastest(known.unionByName(joined.select("from_station_id", F.col("end_id").alias("to_station_id"), (F.col("seconds") + F.col("more")).alias("seconds"))))
    return known


def journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest journey between any two stations, changing trains where lines meet."""
    arrivals = distinct_records(read_table(spark, data_dir, "train_arrivals"))
    return fastest_journeys(legs(arrivals, read_table(spark, data_dir, "station_stops")))

"""Listening reports from the music-service event log (``user_activity``): subscription periods, songs playing at once, related artists.

Rows of one user, or of one hour, are solved in slices of time that only exchange sums and end rows, so neither a very
active user nor a busy day is ever one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.timefmt import MS_PER_HOUR
from rillet.operators.overlaps import closest_by_overlap
from rillet.operators.sequences import equal_runs, millis_slice
from rillet.plans.activity import SONG_PAGE
from rillet.sources.tables import read_table

SPELL_SLICE_SECONDS = 3600


def level_spells(activity: DataFrame) -> DataFrame:
    """Periods in which a logged-in user keeps the same subscription level, numbered per user."""
    users = activity.where(F.col("userId") != "")
    played = F.col("page") == SONG_PAGE
    measures = {"songs": F.when(played, 1).otherwise(0), "listened": F.when(played, F.col("length"))}
    runs = equal_runs(users, ["userId"], ["ts", "sessionId", "itemInSession", "level", "page"], "level", [], measures, millis_slice("ts", SPELL_SLICE_SECONDS))
    return runs.select(
        "userId", F.col("run_no").cast("bigint").alias("spell_no"), "level",
        F.timestamp_millis("first.ts").alias("start_time"), F.timestamp_millis("last.ts").alias("end_time"),
        F.col("first.page").alias("first_page"), F.col("last.page").alias("last_page"), "songs", F.coalesce("listened", F.lit(0.0)).alias("listened_seconds"),
    )


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's history of free and paid periods."""
    return level_spells(read_table(spark, data_dir, "user_activity"))


LEVEL_SPELLS_SQL = """
WITH u AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST, itemInSession, level, page) AS n FROM user_activity WHERE userId <> ''),
c AS (SELECT *, CASE WHEN lag(level) OVER (PARTITION BY userId ORDER BY n) = level THEN 0 ELSE 1 END AS starts FROM u),
s AS (SELECT *, sum(starts) OVER (PARTITION BY userId ORDER BY n) AS spell FROM c)
SELECT userId, spell::BIGINT AS spell_no, level, make_timestamptz(min(ts) * 1000) AS start_time, make_timestamptz(max(ts) * 1000) AS end_time,
  arg_min(page, n) AS first_page, arg_max(page, n) AS last_page, count(*) FILTER (page = 'NextSong')::BIGINT AS songs,
  coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS listened_seconds
FROM s GROUP BY userId, spell, level
"""


def hourly_concurrency(plays: DataFrame) -> DataFrame:
    """Per hour: plays started, the peak of plays running at once and its earliest instant, and the seconds played.

    ``plays`` has ``begin`` and ``end`` in epoch milliseconds, end exclusive. Starts and ends of the same millisecond are
    added up first. What runs into an hour is the sum of all changes before it, so an hour is then solved on its own.
    """
    started = plays.select(F.col("begin").alias("t"), F.lit(1).alias("change"), F.lit(1).alias("started"))
    ended = plays.select(F.col("end").alias("t"), F.lit(-1).alias("change"), F.lit(0).alias("started"))
    hour = F.floor(F.col("t") / MS_PER_HOUR)
    changes = started.unionByName(ended).groupBy("t").agg(F.sum("change").alias("change"), F.sum("started").alias("started")).withColumn("hour", hour)
    by_hour = Window.orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("change").alias("change"))
    hours = hours.select("hour", F.sum("change").over(by_hour).alias("after"), (F.sum("change").over(by_hour) - F.col("change")).alias("before"), F.lead("hour").over(by_hour).alias("next"))
    # Hours without any start or end count too while something plays through them.
    quiet = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1)).select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("before"))
    carried = hours.select("hour", "before").unionByName(quiet)
    marks = carried.select((F.col("hour") * MS_PER_HOUR).alias("t"), F.lit(0).alias("change"), F.lit(0).alias("started"), "hour", "before")
    within = changes.join(carried, "hour").select("t", "change", "started", "hour", "before").unionByName(marks)
    within = within.groupBy("hour", "before", "t").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    w = Window.partitionBy("hour").orderBy("t")
    running = F.col("before") + F.sum("change").over(w)
    until = F.coalesce(F.lead("t").over(w), (F.col("hour") + 1) * MS_PER_HOUR)
    levels = within.select("hour", "t", "started", running.alias("running"), (until - F.col("t")).alias("lasts"))
    report = levels.groupBy("hour").agg(
        F.sum("started").alias("plays_started"), F.max(F.struct("running", (-F.col("t")).alias("earlier"))).alias("peak"), (F.sum(F.col("running") * F.col("lasts")) / 1000).alias("played_seconds")
    )
    return report.where("peak.running > 0").select(
        F.timestamp_millis(F.col("hour") * MS_PER_HOUR).alias("hour_start"), "plays_started", F.col("peak.running").alias("peak"), F.timestamp_millis(-F.col("peak.earlier")).alias("peak_time"), "played_seconds"
    )


def concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many songs play at the same time in each hour."""
    songs = read_table(spark, data_dir, "user_activity").where((F.col("page") == SONG_PAGE) & (F.col("length") >= 1))
    return hourly_concurrency(songs.select(F.col("ts").alias("begin"), (F.col("ts") + F.floor("length") * 1000).alias("end")))


HOURLY_CONCURRENCY_SQL = """
WITH p AS (SELECT ts AS b, ts + floor(length)::BIGINT * 1000 AS e FROM user_activity WHERE page = 'NextSong' AND length >= 1),
h AS (SELECT DISTINCT unnest(range(b // 3600000, (e - 1) // 3600000 + 1)) * 3600000 AS h FROM p),
i AS (SELECT h, h AS t FROM h UNION SELECT b // 3600000 * 3600000, b FROM p),
r AS (SELECT i.h, i.t, count(*) AS n FROM i JOIN p ON p.b <= i.t AND i.t < p.e GROUP BY 1, 2),
s AS (SELECT h.h, sum(least(p.e, h.h + 3600000) - greatest(p.b, h.h)) / 1000 AS played, count(*) FILTER (p.b >= h.h) AS started FROM h JOIN p ON p.b < h.h + 3600000 AND p.e > h.h GROUP BY 1)
SELECT make_timestamptz(h * 1000) AS hour_start, any_value(started)::BIGINT AS plays_started, max(n)::BIGINT AS peak, make_timestamptz(arg_max(t, (n, -t)) * 1000) AS peak_time, any_value(played)::DOUBLE AS played_seconds
FROM r JOIN s USING (h) GROUP BY h
"""


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist the five others with the most similar listeners, for a list of what fans also play."""
    plays = read_table(spark, data_dir, "user_activity").where(F.col("userId") != "")
    related = closest_by_overlap(plays.select(F.col("artist").alias("item"), F.col("userId").alias("member")))
    return related.select(F.col("item").alias("artist"), "rank", F.col("other").alias("related_artist"), F.col("shared").alias("shared_listeners"), "similarity")


RELATED_ARTISTS_SQL = """
WITH l AS (SELECT DISTINCT artist, userId FROM user_activity WHERE artist IS NOT NULL AND userId <> ''),
n AS (SELECT artist, count(*) AS listeners FROM l GROUP BY 1),
p AS (SELECT a.artist, b.artist AS related_artist, count(*)::BIGINT AS shared_listeners FROM l a JOIN l b USING (userId) WHERE a.artist <> b.artist GROUP BY 1, 2),
s AS (SELECT p.*, shared_listeners / (a.listeners + b.listeners - shared_listeners) AS similarity FROM p JOIN n a USING (artist) JOIN n b ON b.artist = related_artist),
r AS (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, shared_listeners DESC, related_artist)::INTEGER AS rank FROM s)
SELECT artist, rank, related_artist, shared_listeners, similarity FROM r WHERE rank <= 5
"""

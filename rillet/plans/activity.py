"""Activity-log analysis over a music-service event log (``user_activity``).

Each row is one event: ``userId`` ('' when logged out), ``sessionId``, ``ts``
(epoch milliseconds), ``page`` ('NextSong', 'Home', 'Submit Downgrade', ...),
song fields on 'NextSong' rows, and profile fields.

The jobs answer the usual questions about such a log: plays per hour,
account phases around downgrades, songs between home-page visits, pages and
names never seen from logged-out visitors, top artists, and the history of
the busiest user. Order-dependent answers (phases, periods) use the sliced
operators of ``rillet.operators.sequences`` so that a single very active user
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.timefmt import millis_to_timestamp, utc_hour_of_millis, utc_month_of_millis, utc_weekday_of_millis
from rillet.operators.aggregates import count_by, profile_columns, rows_at_max, top_by_count
from rillet.operators.joins import not_in, unmatched_values
from rillet.operators.sequences import count_at_or_after, millis_slice
from rillet.sources.tables import read_table

SONG_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"

# Slice length for per-user ordered computations: one minute of event time, so a
# user holding a large share of all events is still cut into small tasks.
USER_SLICE_SECONDS = 60

# Declared schema of the activity log, in the order the jobs publish it.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("page", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("registration", T.LongType()),
        T.StructField("userAgent", T.StringType()),
    ]
)


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_activity")


def _user_rows(df: DataFrame) -> DataFrame:
    """Rows of logged-in users (userId other than '')."""
    return df.where(F.col("userId") != "")


# --- profiles and counts ------------------------------------------------------


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of song length and item position."""
    return profile_columns(_activity(spark, data_dir), ["length", "itemInSession"])


ACTIVITY_PROFILE_SQL = """
SELECT 'length' AS column_name, count(length)::BIGINT AS value_count, avg(length) AS mean, stddev_samp(length) AS stddev,
       min(length)::DOUBLE AS min, max(length)::DOUBLE AS max FROM user_activity
UNION ALL
SELECT 'itemInSession', count(itemInSession)::BIGINT, avg(itemInSession), stddev_samp(itemInSession),
       min(itemInSession)::DOUBLE, max(itemInSession)::DOUBLE FROM user_activity
"""


def hourly_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per UTC hour of day."""
    plays = _activity(spark, data_dir).where(F.col("page") == SONG_PAGE)
    return count_by(plays.select(utc_hour_of_millis("ts").alias("hour")), ["hour"], alias="play_count")


HOURLY_PLAYS_SQL = """
SELECT ((ts // 3600000) % 24)::INTEGER AS hour, count(*)::BIGINT AS play_count
FROM user_activity WHERE page = 'NextSong' GROUP BY 1
"""


# The hour rule as a SQL function, so SQL users get the same UTC hour as the DataFrame jobs.
UTC_HOUR_FUNCTION_DDL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION utc_hour_of_millis(ms BIGINT) RETURNS INT "
    "RETURN CAST(pmod(floor(ms / 3600000), 24) AS INT)"
)

PLAYS_BY_LEVEL_AND_HOUR_SPARK_SQL = """
SELECT level, utc_hour_of_millis(ts) AS hour, count(*) AS play_count
FROM user_activity
WHERE page = 'NextSong'
GROUP BY level, utc_hour_of_millis(ts)
"""


def register_activity_sql(spark: SparkSession, data_dir: str, view: str = "user_activity") -> None:
    """Expose the log as a temporary view and the hour rule as a SQL function."""
    _activity(spark, data_dir).createOrReplaceTempView(view)
    spark.sql(UTC_HOUR_FUNCTION_DDL)


def hourly_plays_by_level_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per subscription level and UTC hour, written in Spark SQL."""
    register_activity_sql(spark, data_dir)
    return spark.sql(PLAYS_BY_LEVEL_AND_HOUR_SPARK_SQL)


PLAYS_BY_LEVEL_SQL = """
SELECT level, ((ts // 3600000) % 24)::INTEGER AS hour, count(*)::BIGINT AS play_count
FROM user_activity WHERE page = 'NextSong' GROUP BY 1, 2
"""


# --- downgrade phases and periods ---------------------------------------------


def downgrade_phases(df: DataFrame, by_row: bool = False) -> DataFrame:
    """Per user row, the user's downgrade submissions at or after it.

    By time (default) rows tied in ``ts`` share a count. By row the order is
    ``ts``, then ``sessionId`` (nulls first), then ``itemInSession``, and a
    row counts itself.
    """
    rows = _user_rows(df).select("userId", "sessionId", "itemInSession", "ts", "page")
    flag = F.col("page") == DOWNGRADE_PAGE
    if by_row:
        order = [F.desc("ts"), F.desc_nulls_last("sessionId"), F.desc("itemInSession"), F.desc("page")]
        frame = "rows"
    else:
        order = [F.desc("ts")]
        frame = "range"
    return count_at_or_after(rows, ["userId"], order, flag, millis_slice("ts", USER_SLICE_SECONDS), "phase", frame)


def user_downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user row with the number of the user's downgrades at or after its time."""
    return downgrade_phases(_activity(spark, data_dir))


DOWNGRADE_PHASES_SQL = """
SELECT userId, sessionId, itemInSession, ts, page,
  sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
    PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS phase
FROM user_activity WHERE userId <> ''
"""


def user_downgrade_phases_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The downgrade phase counted over rows in a total order."""
    return downgrade_phases(_activity(spark, data_dir), by_row=True)


DOWNGRADE_PHASES_BY_ROW_SQL = """
SELECT userId, sessionId, itemInSession, ts, page,
  sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
    PARTITION BY userId ORDER BY ts DESC, sessionId DESC NULLS LAST, itemInSession DESC, page DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS phase
FROM user_activity WHERE userId <> ''
"""


def songs_between_visits(df: DataFrame) -> DataFrame:
    """Average songs per (user, period between home visits); empty periods left out."""
    rows = _user_rows(df).where(F.col("page").isin(SONG_PAGE, HOME_PAGE)).select("userId", "ts", "page")
    periods = count_at_or_after(rows, ["userId"], [F.desc("ts")], F.col("page") == HOME_PAGE, millis_slice("ts", USER_SLICE_SECONDS), "period")
    songs = periods.where(F.col("page") == SONG_PAGE).groupBy("userId", "period").agg(F.count(F.lit(1)).alias("songs"))
    return songs.agg(F.avg("songs").alias("avg_songs"))


def songs_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average number of songs users play between visits to the home page."""
    return songs_between_visits(_activity(spark, data_dir))


SONGS_BETWEEN_HOME_SQL = """
WITH r AS (
  SELECT userId, page, sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
    PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM user_activity WHERE userId <> '' AND page IN ('NextSong', 'Home')
)
SELECT avg(n)::DOUBLE AS avg_songs FROM (SELECT userId, period, count(*) AS n FROM r WHERE page = 'NextSong' GROUP BY 1, 2)
"""


# --- set differences -----------------------------------------------------------


def pages_never_seen_logged_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pages that no logged-out visitor reached (an anti join)."""
    df = _activity(spark, data_dir)
    return unmatched_values(df, df.where(F.col("userId") == ""), "page")


PAGES_NEVER_LOGGED_OUT_SQL = """
SELECT DISTINCT page FROM user_activity EXCEPT SELECT page FROM user_activity WHERE userId = ''
"""


def first_names_not_in_logged_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first names of users NOT IN the logged-out rows' first names (SQL null rules)."""
    df = _activity(spark, data_dir)
    candidates = _user_rows(df).where(F.col("firstName").isNotNull()).select("firstName").distinct()
    return not_in(candidates, "firstName", df.where(F.col("userId") == ""), "firstName")


FIRST_NAMES_NOT_IN_SQL = """
SELECT DISTINCT firstName FROM user_activity
WHERE userId <> '' AND firstName IS NOT NULL
  AND firstName NOT IN (SELECT firstName FROM user_activity WHERE userId = '')
"""


# --- top-k and maxima ---------------------------------------------------------


def top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most played artist (ties to the smallest name)."""
    return top_by_count(_activity(spark, data_dir), "artist", 1, alias="plays")


TOP_ARTIST_SQL = """
SELECT artist, count(*)::BIGINT AS plays FROM user_activity WHERE artist IS NOT NULL
GROUP BY 1 ORDER BY plays DESC, artist LIMIT 1
"""


def artists_at_max_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """All artists tied for the largest play count."""
    counts = count_by(_activity(spark, data_dir).where(F.col("artist").isNotNull()), ["artist"], alias="plays")
    return rows_at_max(counts, "plays")


ARTISTS_AT_MAX_SQL = """
WITH c AS (SELECT artist, count(*)::BIGINT AS plays FROM user_activity WHERE artist IS NOT NULL GROUP BY 1)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""


def female_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users on rows marked female."""
    df = _activity(spark, data_dir).where(F.col("gender") == "F")
    return df.agg(F.count_distinct("userId").alias("users"))


FEMALE_USERS_SQL = """
SELECT count(DISTINCT userId)::BIGINT AS users FROM user_activity WHERE gender = 'F'
"""


def busiest_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the user with the most rows (ties to the smallest userId).

    The busiest user is one aggregate over the userId column; their rows are
    then read with ``userId = <that user>`` pushed into the Parquet scan, so
    row groups of other users are skipped.
    """
    rows = _user_rows(_activity(spark, data_dir))
    busiest = top_by_count(rows, "userId", 1, alias="rows").first()
    history = rows.select("userId", "firstName", "page", "song", "ts")
    if busiest is None:
        return history.limit(0)
    return history.where(F.col("userId") == F.lit(busiest["userId"]))


BUSIEST_USER_SQL = """
WITH b AS (SELECT userId FROM user_activity WHERE userId <> '' GROUP BY 1 ORDER BY count(*) DESC, userId LIMIT 1)
SELECT userId, firstName, page, song, ts FROM user_activity WHERE userId IN (SELECT userId FROM b)
"""


# --- row-wise cleaning and derived columns ------------------------------------


def drop_invalid(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty userId or a null sessionId (a userId of spaces is kept)."""
    return df.dropna(subset=["userId", "sessionId"]).where(F.col("userId") != "")


def valid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows with a usable user and session id, all columns unchanged."""
    return drop_invalid(_activity(spark, data_dir)).select(*ACTIVITY_SCHEMA.fieldNames())


VALID_ACTIVITY_SQL = """
SELECT userId, sessionId, ts, page, artist, song, length, auth, firstName, lastName, gender, level, location, method,
       status, itemInSession, registration, userAgent
FROM user_activity WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL
"""


def downgrade_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row marked 1 when it is a downgrade submission, else 0 (null page gives 0)."""
    df = _activity(spark, data_dir)
    flag = F.when(F.col("page") == DOWNGRADE_PAGE, 1).otherwise(0).cast("int")
    return df.select("userId", "sessionId", "itemInSession", "ts", "page", flag.alias("downgraded"))


DOWNGRADE_FLAGS_SQL = """
SELECT userId, sessionId, itemInSession, ts, page,
  (CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)::INTEGER AS downgraded FROM user_activity
"""


def activity_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time as a timestamp with its UTC hour, weekday (Monday 0) and month."""
    df = _activity(spark, data_dir)
    return df.select(
        "sessionId",
        "itemInSession",
        "ts",
        millis_to_timestamp("ts").alias("event_time"),
        utc_hour_of_millis("ts").alias("hour"),
        utc_weekday_of_millis("ts").alias("weekday"),
        utc_month_of_millis("ts").alias("month"),
    )


TIME_PARTS_SQL = """
SELECT sessionId, itemInSession, ts, epoch_ms(ts) AS event_time,
  ((ts // 3600000) % 24)::INTEGER AS hour,
  (isodow(epoch_ms(ts)::TIMESTAMP) - 1)::INTEGER AS weekday,
  month(epoch_ms(ts)::TIMESTAMP)::INTEGER AS month
FROM user_activity
"""


def song_plays_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per title with case variants merged (lower case by Unicode rules)."""
    plays = _activity(spark, data_dir).where((F.col("page") == SONG_PAGE) & F.col("song").isNotNull())
    return count_by(plays.select(F.lower("song").alias("song_key")), ["song_key"], alias="play_count")


SONG_PLAYS_ANY_CASE_SQL = """
SELECT lower(song) AS song_key, count(*)::BIGINT AS play_count FROM user_activity
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1
"""


def distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct pages of the log."""
    return _activity(spark, data_dir).select("page").distinct()


DISTINCT_PAGES_SQL = """
SELECT DISTINCT page FROM user_activity
"""


# --- file formats -------------------------------------------------------------

CSV_NULL_MARKER = "\\N"
#: Keeps outer spaces, and doubles quotes inside values.
CSV_FORMAT = {"header": True, "nullValue": CSV_NULL_MARKER, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def _escape_text(value: Column) -> Column:
    """Backslashes doubled and line breaks as ``\\n`` and ``\\r``, so that a row is one line and no value reads as the null marker."""
    value = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(value, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _unescape_text(value: Column) -> Column:
    """The inverse: pairs of backslashes are set apart first, as the letter behind one may be an ``n`` of the text."""
    parts = F.split(value, r"\\\\", -1)
    plain = F.transform(parts, lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(value.isNotNull(), F.array_join(plain, "\\"))


def json_lines_to_csv(spark: SparkSession, json_path: str, csv_path: str, schema: T.StructType = ACTIVITY_SCHEMA) -> DataFrame:
    """Read JSON lines with a declared schema, write CSV with a header, read it back.

    Every value survives the round trip: nulls are written as a marker, so an empty string stays one, and backslashes
    and line breaks are escaped, so files can be split between tasks at any line.
    """
    rows = spark.read.schema(schema).json(json_path)
    _each_text(rows, _escape_text).write.mode("errorifexists").options(**CSV_FORMAT).csv(csv_path)
    return _each_text(spark.read.schema(schema).options(**CSV_FORMAT).csv(csv_path), _unescape_text)


ACTIVITY_ROWS_SQL = """
SELECT userId, sessionId, ts, page, artist, song, length, auth, firstName, lastName, gender, level, location, method,
       status, itemInSession, registration, userAgent FROM user_activity
"""

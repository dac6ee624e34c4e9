"""Jobs over an archived message log: metadata, compaction, retention, replay, statistics.

The archive (``topic_log``) holds records in the envelope layout: key, value,
topic, partition, offset, timestamp. A record is one distinct (topic,
partition, offset); redelivered copies are collapsed first.

``archive_topics`` keeps such an archive up to date from a stream, partitioned
by topic and UTC day, exactly once across restarts. Retention works by whole day
folders; jobs delete only those of tables that they wrote themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.timefmt import utc_date_of_timestamp
from rillet.operators.records import TOPIC_IDENTITY, distinct_records
from rillet.operators.tables import compact_log
from rillet.session import scratch_path
from rillet.sources.tables import BYTES_PER_TRIGGER, read_table, stream_table
from rillet.streaming import runner

#: Consecutive offsets of one topic partition that an archive file may hold.
OFFSETS_PER_FILE = 1_000_000
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log")


def record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's time (epoch ms) and key as text beside its payload text."""
    log = _log(spark, data_dir)
    return log.select(
        "topic",
        "partition",
        "offset",
        F.unix_millis("timestamp").alias("rowtime"),
        F.col("key").cast("string").alias("rowkey"),
        F.col("value").cast("string").alias("payload"),
    )


RECORD_METADATA_SQL = """
SELECT topic, partition, "offset", (epoch_us("timestamp") // 1000)::BIGINT AS rowtime, decode(key) AS rowkey, decode(value) AS payload FROM topic_log
"""


def compact_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last record per (topic, partition, key); keys whose last value is null are deleted."""
    return compact_log(_log(spark, data_dir)).select("topic", "partition", "offset", "key", "value", "timestamp")


COMPACTED_LOG_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log),
last AS (SELECT topic, partition, key, max("offset") AS "offset" FROM r WHERE key IS NOT NULL GROUP BY 1, 2, 3)
SELECT r.topic, r.partition, r."offset", r.key, r.value, r."timestamp" FROM r JOIN last USING (topic, partition, key, "offset")
WHERE r.value IS NOT NULL
UNION ALL
SELECT topic, partition, "offset", key, value, "timestamp" FROM r WHERE key IS NULL
"""


# --- archiving ------------------------------------------------------------------


def archive_stream(log_stream: DataFrame, pattern: str = ".*") -> DataFrame:
    """Records of every topic matching ``pattern``, copies dropped, with their UTC day.

    Records of one day and range of offsets come together, so that the number of files follows the size of the log, not
    the number of tasks.
    """
    matched = log_stream.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    records = distinct_records(matched, TOPIC_IDENTITY)
    dated = records.select(*RECORD_COLUMNS, utc_date_of_timestamp("timestamp").alias("day"))
    return dated.repartition("topic", "day", "partition", F.floor(F.col("offset") / OFFSETS_PER_FILE))


ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)


def run_archive(spark: SparkSession, log_stream: DataFrame, target: runner.StreamTarget, pattern: str = ".*"):
    """Archive the stream to Parquet partitioned by topic and day (append, exactly once)."""
    return runner.run_available(archive_stream(log_stream, pattern), target, "append", partition_by=("topic", "day"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back with its declared schema (topic and day come from folder names)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_SCHEMA.fieldNames())


def archive_topics(spark: SparkSession, data_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER, target: runner.StreamTarget | None = None) -> DataFrame:
    """Archive all topics from their first record into day- and topic-partitioned Parquet."""
    target = target or runner.StreamTarget.fresh(spark, "topic-archive")
    run_archive(spark, stream_table(spark, data_dir, "topic_log", bytes_per_trigger), target)
    return read_archive(spark, target.output)


ARCHIVE_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM topic_log
"""


def expired_days(spark: SparkSession, archive_path: str, oldest_kept_day: dt.date) -> list[str]:
    """The day folders of an archive that lie before ``oldest_kept_day``, for whoever cleans up the storage."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{archive_path}/topic=*/day=*")
    days = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [status.getPath() for status in days]
    return [path.toString() for path in paths if path.getName() < f"day={oldest_kept_day.isoformat()}"]


def recent_records(records: DataFrame, retention_hours: int = 168) -> DataFrame:
    """Records no older than the retention period before the newest record.

    If the records have the ``day`` of an archive, whole expired days are not read at all.
    """
    newest_us = records.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    if newest_us is None:
        return records
    cutoff_us = newest_us - retention_hours * 3_600_000_000
    kept = records.where(F.col("timestamp") >= F.timestamp_micros(F.lit(cutoff_us)))
    if "day" in records.columns:
        kept = kept.where(F.col("day") >= F.lit(dt.datetime.fromtimestamp(cutoff_us / 1_000_000, tz=dt.timezone.utc).date()))
    return kept


def retain_recent_log(spark: SparkSession, data_dir: str, retention_hours: int = 168) -> DataFrame:
    """Where the records stand that are still within the retention period.

    The records' identities, not their payloads, are laid out by topic and day in a table of this job's own. Its expired
    day folders are deleted whole, and the day that straddles the cut-off is filtered by row when read.
    """
    table = scratch_path(spark, "retained-log")
    identity = _log(spark, data_dir).select("topic", "partition", "offset", "timestamp", utc_date_of_timestamp("timestamp").alias("day"))
    identity.write.partitionBy("topic", "day").parquet(table)
    schema = T.StructType([field for field in ARCHIVE_SCHEMA if field.name in identity.columns])
    kept = recent_records(spark.read.schema(schema).parquet(table), retention_hours)
    oldest = kept.agg(F.min("day")).first()[0]
    if oldest is not None:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for folder in map(hadoop.Path, expired_days(spark, table, oldest)):
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        # Listed anew: days before the oldest kept record are gone now.
        kept = recent_records(spark.read.schema(schema).parquet(table), retention_hours)
    return distinct_records(kept, TOPIC_IDENTITY).select("topic", "partition", "offset", "timestamp")


RETAINED_LOG_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp" FROM topic_log
WHERE "timestamp" >= (SELECT max("timestamp") FROM topic_log) - INTERVAL 168 HOUR
"""


def replay_from(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Records at or after the start offset of their (topic, partition).

    ``start_offsets`` has one row per partition (topic, partition,
    start_offset). It is small whatever the log holds and always broadcast, so the offset filter runs next to the scan and
    only replayed records are shuffled, by offset too, to drop copies. Spark does not know its size where it is computed from
    the log, and would otherwise send each topic partition to one task.
    """
    starts = F.broadcast(start_offsets.select("topic", "partition", "start_offset"))
    replayed = log.join(starts, ["topic", "partition"], "inner").where(F.col("offset") >= F.col("start_offset"))
    return distinct_records(replayed, TOPIC_IDENTITY).select("topic", "partition", "offset", "key", "value")


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct records, offset and time range, and skew for every topic partition.

    Skew is a partition's record count over the mean record count of its
    topic's partitions; the mean comes from a window over the (small)
    per-partition table.
    """
    log = _log(spark, data_dir)
    per_record = log.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("t_min"), F.max("timestamp").alias("t_max")
    )
    stats = per_record.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("record_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("t_min").alias("first_time"),
        F.max("t_max").alias("last_time"),
    )
    mean = F.avg("record_count").over(Window.partitionBy("topic"))
    return stats.withColumn("skew", F.col("record_count") / mean)


PARTITION_STATS_SQL = """
WITH s AS (SELECT topic, partition, count(*)::BIGINT AS row_count, count(DISTINCT "offset")::BIGINT AS record_count,
  min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS first_time, max("timestamp") AS last_time
  FROM topic_log GROUP BY 1, 2)
SELECT *, record_count / avg(record_count) OVER (PARTITION BY topic) AS skew FROM s
"""


def merge_web_topics(spark: SparkSession, data_dir: str, prefix: str = "web.") -> DataFrame:
    """All rows of topics whose name starts with the prefix as one stream of records, duplicates kept."""
    log = _log(spark, data_dir)
    return log.where(F.col("topic").startswith(prefix)).select("topic", "partition", "offset", "key", "value")


MERGED_WEB_SQL = """
SELECT topic, partition, "offset", key, value FROM topic_log WHERE regexp_matches(topic, '^web\\.')
"""


def stream_log_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One record per line of the text files arriving in ``folder``, with the path of the file it came from.

    Spark's file source picks up each completed (rotated) file once; a file
    that is still being appended to is not tailed.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))

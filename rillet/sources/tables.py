"""Named Parquet tables in a data folder, read in batch or as a stream.

A table ``name`` lives at ``<data_dir>/<name>.parquet``, which may be a single
file or a folder of part files. Batch reads let Catalyst push filters and
column pruning into the Parquet scan. Streaming reads use the file source, so
a folder that receives new files is processed incrementally with exactly-once
bookkeeping in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Bytes of files taken per micro-batch, so that a first run over a large folder proceeds in batches of bounded size.
BYTES_PER_TRIGGER = 64 << 30

#: Columns of the tables that are read as streams, which need a schema before the first file arrives.
STREAM_SCHEMAS = {
    "topic_log": "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    "police_calls": """crime_id string, original_crime_type_name string, report_date timestamp, call_date timestamp, offense_date timestamp,
        call_time string, call_date_time timestamp, disposition string, address string, city string, state string, agency_id string,
        address_type string, common_location string""",
    "web_clicks": """partition int, offset bigint, record_time timestamp, email string, timestamp string, uri string, number int,
        attributes array<struct<name: string, element: string, content: string>>""",
    "page_changes": "change_seq bigint, uri string, description string, created string, changed_at timestamp",
    "station_stops": """stop_id int, direction_id string, stop_name string, station_name string, station_descriptive_name string, station_id int,
        `order` int, red boolean, blue boolean, green boolean""",
    "train_arrivals": """timestamp bigint, partition int, offset bigint, station_id int, train_id string, direction string, line string,
        train_status string, prev_station_id int, prev_direction string""",
    "turnstile_entries": "timestamp bigint, partition int, offset bigint, station_id int, station_name string, line string, entries int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one named table."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one of the ``STREAM_SCHEMAS``, in batches of so many bytes, or of so many files if that is given.

    A folder table is streamed as a folder. A single-file table is streamed
    from its parent folder with a file-name filter, as the file source only
    accepts folders.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader.option("maxBytesPerTrigger", bytes_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))

"""Page tables from a changelog: the latest version of each page, derived tables, deletes.

``page_changes`` is a changelog keyed by uri; a row with a null description
deletes the page. The current table keeps per uri the change with the largest
(changed_at, change_seq), then drops deleted uris. The same is read from the
page topic of the archived log, where a null value deletes the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.payloads import decode_object, utf8_text
from rillet.operators.records import distinct_records
from rillet.operators.tables import filter_table, latest_by_key, live_rows
from rillet.sources.tables import read_table, stream_table
from rillet.streaming import runner

PAGE_TOPIC = "web.pages"
PAGE_PAYLOAD_SCHEMA = T.StructType([T.StructField("uri", T.StringType()), T.StructField("description", T.StringType()), T.StructField("created", T.StringType())])


def latest_pages(changes: DataFrame) -> DataFrame:
    """Latest change per uri (deletes included, as null description); batch or stream."""
    return latest_by_key(changes, ["uri"], ["changed_at", "change_seq"], ["description", "created", "changed_at"])


def page_table_latest(spark: SparkSession, data_dir: str, target: runner.StreamTarget | None = None) -> DataFrame:
    """The current page table, kept by a stream in update mode and read with deletes applied."""
    stream = latest_pages(stream_table(spark, data_dir, "page_changes"))
    table = runner.materialize(spark, stream, "page-table", "update", keys=["uri"], target=target)
    return live_rows(table, F.col("description").isNull())


def page_table_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current page table computed in one batch job."""
    return live_rows(latest_pages(read_table(spark, data_dir, "page_changes")), F.col("description").isNull())


LATEST_PAGES_SQL = """
SELECT uri, description, created, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY uri ORDER BY changed_at DESC, change_seq DESC) AS rn FROM page_changes)
WHERE rn = 1 AND description IS NOT NULL
"""


def pages_starting_with_a(spark: SparkSession, data_dir: str, prefix: str = "http://www.a") -> DataFrame:
    """Current pages whose uri starts with the prefix; a deleted or changed page leaves."""
    current = page_table_batch(spark, data_dir)
    return filter_table(current, F.col("uri").startswith(prefix)).select("uri", "description", "changed_at")


PAGES_WITH_PREFIX_SQL = """
SELECT uri, description, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY uri ORDER BY changed_at DESC, change_seq DESC) AS rn FROM page_changes)
WHERE rn = 1 AND description IS NOT NULL AND starts_with(uri, 'http://www.a')
"""


def page_changelog_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest page version per uri from the page topic; a null value deletes the page."""
    log = read_table(spark, data_dir, "topic_log")
    rows = log.where((F.col("topic") == PAGE_TOPIC) & F.col("key").isNotNull())
    records = distinct_records(rows).select(utf8_text("key").alias("uri"), "timestamp", "partition", "offset", utf8_text("value").alias("payload"))
    latest = latest_by_key(records, ["uri"], ["timestamp", "partition", "offset"], ["payload"])
    live = latest.where(F.col("payload").isNotNull())
    r = decode_object(F.col("payload"), PAGE_PAYLOAD_SCHEMA)
    return live.select("uri", r["description"].alias("description"), r["created"].alias("created"))


PAGE_TOPIC_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") * FROM topic_log WHERE topic = 'web.pages' AND key IS NOT NULL),
l AS (SELECT decode(key) AS uri, decode(value) AS v, row_number() OVER (PARTITION BY decode(key) ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn FROM r)
SELECT uri,
  CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.description') END AS description,
  CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.created') END AS created
FROM l WHERE rn = 1 AND v IS NOT NULL
"""

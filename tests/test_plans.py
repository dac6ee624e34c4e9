"""Plan properties: no Python in batch plans, pushdown into the scan, results independent of shuffle width."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from compare import data_root
from rillet.plans import activity, archive, clicks, pages, transit
from rillet.streaming.runner import session_setting

BATCH_QUERIES = [
    activity.user_downgrade_phases,
    activity.songs_between_home_visits,
    activity.first_names_not_in_logged_out,
    clicks.running_click_totals,
    clicks.uri_sessions,
    clicks.top_numbers_batch,
    clicks.nest_click_attributes,
    clicks.click_purchase_within_hour,
    clicks.click_purchase_pairs,
    clicks.click_schema_drift_report,
    pages.page_changelog_from_topic,
    archive.compact_topic_log,
    archive.topic_partition_stats,
    transit.platform_occupancy_batch,
    transit.train_previous_position,
    transit.expected_ridership,
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_batch_plans_stay_in_the_jvm(spark, query):
    plan = _plan(query(spark, os.path.join(data_root(), "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_results_do_not_depend_on_shuffle_width(spark):
    data = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append([spark_rows(q(spark, data)) for q in (activity.user_downgrade_phases_by_row, clicks.uri_sessions, clicks.running_click_totals, transit.train_previous_position)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_topic_prefix_reaches_the_scan(spark):
    plan = _plan(archive.merge_web_topics(spark, os.path.join(data_root(), "sf0.001")))
    assert "StringStartsWith(topic,web.)" in plan


def test_compaction_shuffles_each_payload_once(spark):
    plan = _plan(archive.compact_topic_log(spark, os.path.join(data_root(), "sf0.001")))
    # One for records with a key and one for those without.
    assert plan.count("Exchange hashpartitioning") == 2


def test_replay_deals_one_busy_topic_partition_to_many_tasks(spark, scratch):
    rows = spark.range(2000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "encode(string(id), 'UTF-8') AS key", "encode(string(id), 'UTF-8') AS value")
    rows.union(rows.limit(50)).write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    starts = log.groupBy("topic", "partition").agg((F.min("offset") + 1000).alias("start_offset"))
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"), session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        replayed = archive.replay_from(log, starts).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.offset for r in replayed) == list(range(1000, 2000))
    assert len({r.task for r in replayed}) > 1

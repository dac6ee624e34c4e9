"""Streams: restart from a checkpoint, late rows behind the watermark, record round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_root, spark_rows
from rillet.operators.records import distinct_records
from rillet.plans import archive, clicks, transit
from rillet.sources.tables import STREAM_SCHEMAS, read_table, stream_table
from rillet.streaming import partials, runner

UTC = dt.timezone.utc


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files arriving one after another."""
    with_part = df.withColumn("__part", F.pmod(F.xxhash64("offset"), F.lit(parts)))
    for i in range(parts):
        with_part.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def test_append_stream_restart_loses_and_repeats_nothing(spark, scratch):
    src = read_table(spark, os.path.join(data_root(), "sf0.001"), "web_clicks")
    folder = os.path.join(scratch, "in")
    _split_into_files(src.limit(10**9).where(F.col("offset") % 2 == 0), folder, 2)
    target = runner.StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream = lambda: clicks.threshold_clicks(spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(folder))
    runner.run_available(stream(), target, "append")
    _split_into_files(src.where(F.col("offset") % 2 == 1), folder, 2)
    runner.run_available(stream(), target, "append")
    runner.run_available(stream(), target, "append")
    got = runner.read_result(spark, target, "append", clicks.threshold_clicks(src).schema)
    assert spark_rows(got) == spark_rows(clicks.threshold_clicks(src))


def test_jobs_go_on_where_they_stopped(spark, scratch):
    data = os.path.join(data_root(), "odd")
    src = read_table(spark, data, "web_clicks")
    folder = os.path.join(scratch, "web_clicks.parquet")
    jobs = {"totals": clicks.uri_number_totals, "threshold": clicks.clicks_over_threshold, "sessions": clicks.uri_sessions_stream}
    targets = {name: runner.StreamTarget(f"{scratch}/{name}/out", f"{scratch}/{name}/checkpoint") for name in jobs}
    for part in (F.col("partition") == 0, F.col("partition") != 0, F.lit(False)):
        _split_into_files(src.where(part), folder, 1)
        results = {name: job(spark, scratch, target=targets[name]) for name, job in jobs.items()}
    for name, job in jobs.items():
        assert spark_rows(results[name]) == spark_rows(job(spark, data))


def test_sample_size_within_bounds(spark):
    data = os.path.join(data_root(), "sf0.01")
    n = read_table(spark, data, "web_clicks").count()
    k = clicks.sample_clicks(spark, data).count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_scores_are_deterministic_and_in_range(spark):
    data = os.path.join(data_root(), "odd")
    scored = clicks.scored_clicks(spark, data)
    per_record = scored.groupBy("partition", "offset").agg(F.countDistinct("score").alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi"))
    assert per_record.where((F.col("n") > 1) | (F.col("lo") < 0) | (F.col("hi") > 100)).count() == 0


def test_click_purchase_stream_join_emits_unmatched_after_hour(spark, scratch):
    clicks_dir, purchases_dir = os.path.join(scratch, "c"), os.path.join(scratch, "p")
    c_schema = "click_partition int, click_offset bigint, click_time timestamp, user string"
    p_schema = "purchase_partition int, purchase_offset bigint, purchase_time timestamp, user string"
    at = lambda h, m=0: dt.datetime(2026, 3, 2, h, m, tzinfo=UTC)
    # Made-up users: u buys within the hour of the first click only; v arrives later and moves time on.
    waves = [
        ([(0, 1, at(10), "u"), (0, 2, at(12), "u")], [(0, 1, at(10, 30), "u")]),
        ([(0, 3, at(16), "v")], [(0, 2, at(16, 10), "v")]),
        ([(0, 4, at(20), "v")], [(0, 3, at(20, 5), "v")]),
    ]
    target = runner.StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    for c_rows, p_rows in waves:
        spark.createDataFrame(c_rows, c_schema).coalesce(1).write.mode("append").parquet(clicks_dir)
        spark.createDataFrame(p_rows, p_schema).coalesce(1).write.mode("append").parquet(purchases_dir)
        c = spark.readStream.schema(c_schema).parquet(clicks_dir)
        p = spark.readStream.schema(p_schema).parquet(purchases_dir)
        runner.run_available(clicks.click_purchase_stream_join(c, p, 3600, 3600), target, "append")
    got = {(r.click_offset, r.purchase_offset) for r in runner.read_result(spark, target, "append", clicks.click_purchase_stream_join(
        spark.readStream.schema(c_schema).parquet(clicks_dir), spark.readStream.schema(p_schema).parquet(purchases_dir)).schema).collect()}
    assert (1, 1) in got and (3, 2) in got and (4, 3) in got
    assert (2, None) in got
    assert not any(c == 1 and p is None for c, p in got)


CLICK = "partition int, offset bigint, record_time timestamp, email string, timestamp string, uri string, number int"


def _click_waves() -> list[list[tuple]]:
    """Made-up clicks in order of time, in three deliveries: one page has most of them, some tie, some come twice."""
    pick = random.Random(11)
    rows, second = [], 0
    for i in range(400):
        second += pick.choice((0, 0, 1, 45))
        uri = "hot" if pick.random() < 0.7 else pick.choice("ab")
        rows.append((i % 3, i, dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=second), None, None, uri, pick.choice((None, 1, 7, 7, 900))))
    return [rows[:150] + rows[100:120], rows[140:260], rows[260:]]


@pytest.fixture()
def click_deliveries(spark, scratch):
    """Each step delivers the next wave of clicks and gives all clicks so far, without copies."""

    def deliver():
        seen = {}
        for wave in _click_waves():
            spark.createDataFrame(wave, CLICK).repartition(3).write.mode("append").parquet(f"{scratch}/web_clicks.parquet")
            seen |= {(r[0], r[1]): r for r in wave}
            yield list(seen.values())

    return deliver


def test_running_totals_go_on_over_batches_and_restarts(spark, scratch, click_deliveries, monkeypatch):
    monkeypatch.setattr(partials, "SNAPSHOT_EVERY", 2)
    target = runner.StreamTarget(f"{scratch}/out", f"{scratch}/ckpt")
    for seen in click_deliveries():
        got = clicks.running_click_totals_stream(spark, scratch, target).collect()
        totals, want = Counter(), {}
        for partition, offset, time, _, _, uri, number in sorted(seen, key=lambda r: (r[2], r[0], r[1])):
            totals[uri] += number or 0
            want[partition, offset] = (uri, totals[uri])
        assert len(got) == len(want)
        assert {(r.partition, r.offset): (r.uri, r.running_total) for r in got} == want


def test_top_numbers_merge_over_batches_and_restarts(spark, scratch, click_deliveries, monkeypatch):
    monkeypatch.setattr(partials, "SNAPSHOT_EVERY", 2)
    target = runner.StreamTarget(f"{scratch}/out", f"{scratch}/ckpt")
    for seen in click_deliveries():
        got = clicks.top_numbers_per_uri(spark, scratch, k=3, target=target)
        groups = defaultdict(list)
        for _, _, time, _, _, uri, number in seen:
            if number is not None:
                groups[uri, int(time.timestamp()) // 30 * 30].append(number)
        want = {(uri, start, rank): n for (uri, start), numbers in groups.items() for rank, n in enumerate(sorted(numbers, reverse=True)[:3], 1)}
        assert {(r.uri, r.s, r.rank): r.number for r in got.selectExpr("uri", "unix_seconds(window_start) AS s", "rank", "number").collect()} == want
    kept = spark.read.option("recursiveFileLookup", "true").parquet(target.output).groupBy(F.input_file_name(), "uri", "window_start").count()
    assert kept.where("count > 3").count() == 0
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()


def test_hourly_join_reports_every_click_once_across_restarts(spark, scratch):
    # Made-up records of a busy user u, a user without purchases and a click without a user; times in minutes.
    def click(offset: int, minute: int, user: str | None) -> tuple:
        return ("web.clicks", 0, offset, minute, json.dumps({"email": user and f"{user}@example.org", "uri": "x"}))

    def purchase(offset: int, minute: int, user: str) -> tuple:
        return ("shop.purchases", 0, offset, minute, json.dumps({"username": user.upper() + " "}))

    waves = [
        [click(1, 0, "u"), click(1, 0, "u"), click(2, 5, "w"), purchase(1, 0, "u"), purchase(2, 60, "u"), click(3, 61, None), ("web.clicks", 0, 9, 61, "cut {")],
        [click(4, 90, "u"), purchase(3, 90, "u"), purchase(4, 150, "u"), purchase(5, 151, "u")],
        [("web.clicks", 0, 10, 400, None), ("shop.purchases", 0, 10, 400, None)],
    ]
    target = runner.StreamTarget(f"{scratch}/out", f"{scratch}/ckpt")
    for wave in waves:
        rows = [(None, value and value.encode(), topic, p, o, dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(minutes=m), 0) for topic, p, o, m, value in wave]
        log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
        log.write.mode("append").parquet(f"{scratch}/topic_log.parquet")
        got = clicks.click_purchase_within_hour_stream(spark, scratch, target).collect()
    pairs = sorted(((r.click_offset, r.purchase_offset) for r in got), key=repr)
    assert pairs == [(1, 1), (1, 2), (2, None), (3, None), (4, 3), (4, 4)]
    assert all((r.purchase_time is None) == (r.purchase_offset is None) for r in got)


def test_archive_restart_keeps_each_record_once(spark, scratch):
    data = os.path.join(data_root(), "odd")
    log = read_table(spark, data, "topic_log")
    folder = os.path.join(scratch, "log")
    target = runner.StreamTarget(os.path.join(scratch, "archive"), os.path.join(scratch, "ckpt"))
    _split_into_files(log.where(F.col("topic") != "web.clicks"), folder, 2)
    archive.run_archive(spark, spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(folder), target)
    _split_into_files(log, folder, 2)
    archive.run_archive(spark, spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(folder), target)
    back = archive.read_archive(spark, target.output)
    assert back.count() == log.select("topic", "partition", "offset").distinct().count()
    assert back.select("topic", "partition", "offset").distinct().count() == back.count()


def test_log_lines_stream_emits_each_line_once(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    # Made-up log lines in two rotated files; the second arrives after the first run.
    with open(os.path.join(folder, "app.log.1"), "w") as f:
        f.write("first line\nsecond line\n\n")
    target = runner.StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    runner.run_available(archive.stream_log_lines(spark, folder), target, "append")
    with open(os.path.join(folder, "app.log.2"), "w") as f:
        f.write("third line\n")
    stream = archive.stream_log_lines(spark, folder, max_files_per_trigger=1)
    runner.run_available(stream, target, "append")
    got = sorted((os.path.basename(r.file), r.line) for r in runner.read_result(spark, target, "append", stream.schema).collect())
    assert got == [("app.log.1", ""), ("app.log.1", "first line"), ("app.log.1", "second line"), ("app.log.2", "third line")]


def test_interval_trigger_keeps_running_until_stopped(spark, scratch):
    src = read_table(spark, os.path.join(data_root(), "sf0.001"), "web_clicks")
    folder = os.path.join(scratch, "in")
    _split_into_files(src, folder, 2)
    target = runner.StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream = clicks.threshold_clicks(spark.readStream.schema(src.schema).parquet(folder))
    query = runner.start(stream, target, "append", trigger="processing_time", interval="1 second", query_name="threshold_clicks_test")
    try:
        query.processAllAvailable()
        _split_into_files(src.where(F.col("offset") < 0), folder, 1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = runner.read_result(spark, target, "append", stream.schema)
    assert spark_rows(got) == spark_rows(clicks.threshold_clicks(src))


def test_update_result_snapshot_keeps_answers(spark, scratch):
    src = read_table(spark, os.path.join(data_root(), "odd"), "web_clicks")
    folder = os.path.join(scratch, "in")
    _split_into_files(src.where(F.col("partition") == 0), folder, 2)
    target = runner.StreamTarget(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))

    def run():
        stream = clicks.uri_totals(distinct_records(spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(folder)))
        runner.run_available(stream, target, "update")
        return stream.schema

    schema = run()
    first = spark_rows(runner.read_result(spark, target, "update", schema, keys=["uri"]))
    assert runner.snapshot_result(spark, target, schema, ["uri"]) is not None
    assert spark_rows(runner.read_result(spark, target, "update", schema, keys=["uri"])) == first
    _split_into_files(src.where(F.col("partition") != 0), folder, 2)
    run()
    got = runner.read_result(spark, target, "update", schema, keys=["uri"])
    assert spark_rows(got) == spark_rows(clicks.uri_totals(distinct_records(src)))


def test_routed_arrivals_land_in_their_station_folder(spark, scratch):
    arrivals = read_table(spark, os.path.join(data_root(), "odd"), "train_arrivals")
    path = os.path.join(scratch, "routed")
    transit.write_routed(transit.route_arrivals(arrivals), path)
    folders = sorted(n for n in os.listdir(path) if n.startswith("topic="))
    assert len(folders) == arrivals.select("station_id").distinct().count()
    for name in folders[:5]:
        station = int(name.rsplit(".", 1)[-1])
        rows = spark.read.parquet(os.path.join(path, name))
        assert rows.where(F.col("station_id") != station).count() == 0


def test_retention_leaves_out_whole_expired_days(spark, scratch):
    # Made-up records on three days.
    rows = [(b"k", b"v", "t", 0, i, dt.datetime(2026, 3, d, 12, tzinfo=UTC), 0) for i, d in enumerate([1, 1, 2, 3])]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    path = os.path.join(scratch, "archive")
    archive.archive_stream(log).write.partitionBy("topic", "day").parquet(path)
    assert [os.path.basename(p) for p in archive.expired_days(spark, path, dt.date(2026, 3, 2))] == ["day=2026-03-01"]
    kept = archive.recent_records(archive.read_archive(spark, path), 24)
    assert sorted(r.offset for r in kept.collect()) == [2, 3]
    assert "day#" in kept._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert len(spark.read.parquet(path).select("day").distinct().collect()) == 3


def test_epochs_are_written_once_and_read_when_finished(spark, scratch):
    for rows in (3, 5):  # the second stands for a retry
        runner.write_once(spark.range(rows), scratch, "epoch", 0)
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/epoch=1/attempt=a")
    written = runner.finished_writes(spark, scratch)
    assert list(written) == [0] and spark.read.parquet(written[0]).count() == 3


def test_declared_stream_schemas_fit_the_tables(spark):
    for name in STREAM_SCHEMAS:
        src = read_table(spark, os.path.join(data_root(), "odd"), name)
        assert stream_table(spark, os.path.join(data_root(), "odd"), name).schema.simpleString() == src.schema.simpleString()


def test_status_board_takes_in_what_is_new(spark, scratch):
    data = os.path.join(data_root(), "odd")
    read_table(spark, data, "station_stops").write.parquet(f"{scratch}/station_stops.parquet")
    feeds = ("train_arrivals", "turnstile_entries")
    targets = [runner.StreamTarget(f"{scratch}/{name}-kept", f"{scratch}/{name}-checkpoint") for name in ("station_stops", *feeds)]
    for part in (F.col("partition") == 0, F.col("partition") != 0):
        for name in feeds:
            _split_into_files(read_table(spark, data, name).where(part), f"{scratch}/{name}.parquet", 1)
        board = transit.status_board(spark, scratch, targets)
    assert spark_rows(board) == spark_rows(transit.status_board(spark, data))
    assert not [path for path in board.inputFiles() for name in feeds if f"{name}.parquet" in path]


def test_archive_files_follow_the_size_of_the_log(spark, scratch):
    log = read_table(spark, os.path.join(data_root(), "sf0.001"), "topic_log")
    days = archive.archive_stream(log).select("topic", "day", "partition").distinct().count()
    _split_into_files(log, f"{scratch}/topic_log.parquet", 6)
    target = runner.StreamTarget(f"{scratch}/archive", f"{scratch}/checkpoint")
    archived = archive.archive_topics(spark, scratch, target=target)
    assert len(archived.inputFiles()) <= days
    assert archived.count() == distinct_records(log, ("topic", "partition", "offset")).count()

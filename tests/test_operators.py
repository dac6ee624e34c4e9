"""Edge cases of the operators on small hand-built rows, and sliced operators against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import payloads
from rillet.operators.aggregates import count_by, distinct_count_by, rows_at_max, top_by_count
from rillet.operators.records import distinct_records
from rillet.operators.schema import conform_schema
from rillet.operators.sequences import count_at_or_after, equal_runs, gap_summary, millis_slice, previous_in_order, running_sum, sessions, time_slice, with_latest
from rillet.operators.tables import compact_log, filter_table, latest_by_key
from rillet.operators.windows import assign_window, topk_values, windowed_agg
from rillet.plans import clicks, transit
from rillet.plans.activity import json_lines_to_csv

UTC = dt.timezone.utc


def t(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def test_distinct_count_versus_row_count(spark):
    df = spark.createDataFrame([("A", "x"), ("A", "x"), ("A", "y"), ("A", None)], "k string, v string")
    assert distinct_count_by(df, "k", "v").collect()[0]["distinct_count"] == 2
    assert count_by(df, ["k"]).collect()[0]["count"] == 4


def test_threshold_is_inclusive_and_pattern_strict(spark):
    df = spark.createDataFrame([(99,), (100,), (101,), (None,)], "number int")
    assert df.where(F.col("number") >= 100).count() == 2
    assert df.where(F.col("number") > 100).count() == 1


def test_tumbling_and_hopping_edges(spark):
    df = spark.createDataFrame([(t(0), 1), (t(29), 1), (t(30), 1)], "ts timestamp, v int")
    counts = sorted(r.n for r in windowed_agg(df, "ts", 30, [], [F.count(F.lit(1)).alias("n")]).collect())
    assert counts == [1, 2]
    one = spark.createDataFrame([(t(7), 1)], "ts timestamp, v int")
    assert windowed_agg(one, "ts", 30, [], [F.count(F.lit(1)).alias("n")], step_seconds=5).count() == 6
    tagged = assign_window(spark.createDataFrame([(t(3600),)], "ts timestamp"), "ts", 3600).collect()[0]
    assert tagged.window_start == tagged.ts.replace(tzinfo=None) or tagged.window_start.hour == 1


def test_session_gap_is_strict(spark):
    df = spark.createDataFrame([("u", t(0), 1), ("u", t(300), 2), ("u", t(601), None)], "uri string, ts timestamp, n int")
    out = sorted(sessions(df, ["uri"], "ts", 300, "n", time_slice("ts", 60)).collect(), key=lambda r: r.session_start)
    assert [(r.click_count, r.number_total) for r in out] == [(2, 3), (1, 0)]


def test_topk_keeps_duplicates(spark):
    df = spark.createDataFrame([("u", 5), ("u", 5), ("u", 3), ("u", 1), ("u", None)], "k string, v int")
    assert sorted((r.v for r in topk_values(df, ["k"], "v", 3).collect()), reverse=True) == [5, 5, 3]


def test_compact_log_deletes_and_keeps_unkeyed(spark):
    rows = [
        ("t", 0, 1, b"a", b"1", t(0)),
        ("t", 0, 2, b"a", None, t(1)),
        ("t", 0, 3, b"b", b"2", t(2)),
        ("t", 0, 4, None, b"3", t(3)),
        ("t", 0, 5, None, b"4", t(4)),
    ]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    kept = sorted(r.offset for r in compact_log(log).collect())
    assert kept == [3, 4, 5]


def test_filtered_table_drops_key_that_stops_matching(spark):
    changes = spark.createDataFrame([("http://www.a1", "x", t(0), 1), ("http://www.a1", None, t(5), 2), ("http://www.a2", "y", t(0), 3)], "uri string, description string, changed_at timestamp, change_seq bigint")
    latest = latest_by_key(changes, ["uri"], ["changed_at", "change_seq"], ["description"])
    live = filter_table(latest, F.col("description").isNotNull() & F.col("uri").startswith("http://www.a"))
    assert [r.uri for r in live.collect()] == ["http://www.a2"]


def test_departure_clears_platform(spark):
    # Made-up arrivals: T1 then T2 reach station 1 direction a; T1 moves on to station 2.
    rows = [
        (1000, 0, 1, 1, "T1", "a", "blue", "in_service", None, None),
        (2000, 0, 2, 1, "T2", "a", "blue", "in_service", None, None),
        (3000, 0, 3, 2, "T1", "a", "blue", "in_service", 1, "a"),
    ]
    arrivals = spark.createDataFrame(rows, "timestamp bigint, partition int, offset bigint, station_id int, train_id string, direction string, line string, train_status string, prev_station_id int, prev_direction string")
    stops = spark.createDataFrame([(1,), (2,)], "station_id int")
    state = {(r.station_id, r.direction): r.train_id for r in transit.occupancy(arrivals, stops).collect()}
    assert state == {(1, "a"): None, (2, "a"): "T1"}


def test_line_flags_and_zero_entries(spark):
    stops = spark.createDataFrame([(1, True, True, False), (2, False, False, False)], "stop_id int, red boolean, blue boolean, green boolean")
    assert [(r.stop_id, r.line) for r in transit.stop_lines(stops).collect()] == [(1, "red")]
    feed = spark.createDataFrame([(1, 0), (1, None), (1, 2)], "station_id int, entries int")
    assert transit.rider_counts(feed).collect()[0].riders == 3


def test_no_weather_gives_default(spark):
    empty = spark.createDataFrame([], "partition int, offset bigint, timestamp timestamp, temperature float, status string")
    row = transit.latest_weather(empty).collect()[0]
    assert (row.temperature, row.status) == (70.0, "sunny")


def test_payload_classification(spark):
    # Made-up payloads: invalid JSON, a missing key, a key set to null, a wrapped object.
    rows = [("{bad",), ('{"uri": "u", "timestamp": "x", "email": "e"}',), ('{"uri": null, "timestamp": "x", "number": 1, "user_email": "e"}',), ('"{\\"uri\\": \\"w\\"}"',)]
    df = spark.createDataFrame(rows, "payload string")
    out = clicks.quarantine_click_status(df).collect()
    assert [(r.status, r.missing_keys) for r in out] == [("malformed", None), ("incomplete", "number"), ("accepted", None), ("malformed", None)]
    unwrapped = df.select(payloads.unwrap_json_string("payload").alias("u")).collect()[3].u
    assert unwrapped == '{"uri": "w"}'


def test_reconciled_display_keys(spark):
    # Made-up call payloads with display-style keys.
    df = spark.createDataFrame([('{"Crime Id": "7", "Disposition": "ADV"}',), ('{"crime_id": "8", "Crime Id": "9"}',)], "payload string")
    fields = payloads.reconciled_fields(F.col("payload"), ["crime_id", "disposition"])
    got = [(r.crime_id, r.disposition) for r in df.select(*[c.alias(n) for n, c in fields.items()]).collect()]
    assert got == [("7", "ADV"), ("8", None)]


def test_rows_at_max_keeps_ties_and_top_breaks_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), ("c",), (None,), (None,), (None,)], "artist string")
    counts = count_by(df.where(F.col("artist").isNotNull()), ["artist"], alias="plays")
    assert sorted(r.artist for r in rows_at_max(counts, "plays").collect()) == ["a", "b"]
    assert [r.artist for r in top_by_count(df, "artist", 1).collect()] == ["a"]


def _random_events(spark, n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(keys)}"
        ms = rnd.randrange(0, 6 * 3600 * 1000)
        if rnd.random() < 0.2 and rows:
            ms = rows[-1][1]
        rows.append((k, ms, i % 4, i, rnd.choice([None, 1, 2, 5]), rnd.random() < 0.2))
    return spark.createDataFrame(rows, "k string, ms bigint, p int, o bigint, v int, flag boolean")


@pytest.mark.parametrize("slice_seconds,seed", [(600, 7), (1, 11), (100_000, 13)])
def test_sliced_running_sum_equals_window(spark, slice_seconds, seed):
    df = _random_events(spark, seed=seed)
    order = [F.col("ms"), F.col("p"), F.col("o")]
    got = running_sum(df, ["k"], order, "v", millis_slice("ms", slice_seconds), "rs").select("o", "rs")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("o", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("rs"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("slice_seconds,seed", [(600, 7), (1, 11), (100_000, 13)])
def test_sliced_count_at_or_after_equals_window(spark, slice_seconds, seed):
    df = _random_events(spark, seed=seed)
    got = count_at_or_after(df, ["k"], [F.desc("ms")], F.col("flag"), millis_slice("ms", slice_seconds), "c").select("o", "c")
    w = Window.partitionBy("k").orderBy(F.desc("ms")).rangeBetween(Window.unboundedPreceding, 0)
    want = df.select("o", F.sum(F.col("flag").cast("bigint")).over(w).alias("c"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("slice_seconds,seed", [(600, 7), (1, 11), (100_000, 13)])
def test_sliced_lag_equals_window(spark, slice_seconds, seed):
    df = _random_events(spark, seed=seed)
    got = previous_in_order(df, ["k"], ["ms", "p", "o"], ["o"], millis_slice("ms", slice_seconds)).select("o", "prev_o")
    w = Window.partitionBy("k").orderBy("ms", "p", "o")
    want = df.select("o", F.lag("o").over(w).alias("prev_o"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("slice_seconds,seed", [(600, 7), (1, 11), (100_000, 13)])
def test_latest_fact_equals_search(spark, slice_seconds, seed, keys):
    events, facts = _random_events(spark, seed=seed), _random_events(spark, n=60, seed=seed + 1).select("k", "ms", "o", "v")
    facts = facts.unionByName(events.limit(20).select("k", "ms", (F.col("o") + 1000).alias("o"), "v")).unionByName(facts.limit(1).withColumn("k", F.lit(None).cast("string")))
    events = events.unionByName(events.limit(1).withColumns({"k": F.lit(None).cast("string"), "o": F.lit(9999).cast("bigint")}))
    got = with_latest(events, facts if keys else facts.drop("k"), keys, "ms", ["v"], lambda ms: millis_slice(ms, slice_seconds), order=["o"])
    told = facts.collect()

    def search(e):
        known = [(f.ms, f.o, f.v) for f in told if f.ms <= e.ms and (not keys or (f.k == e.k and e.k is not None))]
        return max(known, key=lambda f: f[:2], default=None)

    rows = got.collect()
    assert len(rows) == events.count() and got.columns == [*events.columns, "latest"]
    assert all((tuple(r.latest) if r.latest else None) == search(r) for r in rows)


@pytest.mark.parametrize("slice_seconds,seed", [(600, 7), (1, 11), (100_000, 13)])
def test_runs_equal_grouping_in_order(spark, slice_seconds, seed):
    df = _random_events(spark, seed=seed)
    got = equal_runs(df, ["k"], ["ms", "p", "o"], "v", [], {"n": F.lit(1), "flags": F.when(F.col("flag"), 1)}, millis_slice("ms", slice_seconds))
    want = []
    for key, rows in itertools.groupby(sorted(df.collect(), key=lambda r: (r.k, r.ms, r.p, r.o)), key=lambda r: r.k):
        for number, (value, run) in enumerate(itertools.groupby(rows, key=lambda r: r.v), 1):
            run = list(run)
            want.append((key, number, value, run[0].o, run[-1].o, len(run), sum(r.flag for r in run) or None))
    assert sorted(((r.k, r.run_no, r.v, r.first.o, r.last.o, r.n, r.flags) for r in got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("slice_seconds,seed", [(600, 7), (1, 11), (100_000, 13)])
def test_gaps_equal_differences_in_order(spark, slice_seconds, seed):
    single = spark.createDataFrame([("once", 5)], "k string, ms bigint")
    df = _random_events(spark, seed=seed).select("k", (F.col("ms") - F.col("ms") % 60_000).alias("ms")).union(single)
    want = {}
    for key, rows in itertools.groupby(sorted(df.collect()), key=lambda r: r.k):
        times = [r.ms for r in rows]
        gaps = [(b - a, -a) for a, b in zip(times, times[1:])]
        longest = max(gaps, default=(None, None))
        want[key] = (len(times), times[0], times[-1], longest[0], None if longest[1] is None else -longest[1])
    got = gap_summary(df, ["k"], "ms", millis_slice("ms", slice_seconds)).collect()
    assert {r.k: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("slice_seconds,seed", [(60, 7), (1, 11), (7200, 13)])
def test_sliced_sessions_equal_unsliced(spark, slice_seconds, seed):
    df = _random_events(spark, seed=seed).withColumn("ts", F.timestamp_millis("ms"))
    a = sessions(df, ["k"], "ts", 120, "v", time_slice("ts", slice_seconds)).collect()
    b = sessions(df, ["k"], "ts", 120, "v", F.lit(0)).collect()
    assert sorted(a) == sorted(b)


def test_distinct_records_collapses_copies(spark):
    df = spark.createDataFrame([(0, 1, "x"), (0, 1, "x"), (1, 1, "y")], "partition int, offset bigint, v string")
    assert distinct_records(df).count() == 2


def test_json_object_test_rejects_trailing_text(spark):
    # Made-up payloads around the edges of "JSON text of an object".
    rows = [('{"a": 1}',), ('  {"a": 1}\n',), ('{"a": 1} trailing',), ('{"a": 1',), ('[1]',), ('"{}"',), ("{}",), (None,)]
    got = [r.ok for r in spark.createDataFrame(rows, "t string").select(payloads.is_json_object("t").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, True, False]


def test_ridership_seed_month_parsing_is_lenient(spark):
    seed = spark.createDataFrame(
        [(1, "1/5/2026", 10.4, 2.5, 3.5, 5), (1, "02/01/2026", 20.5, 2.5, 3.5, 5), (2, "junk", 7.0, 1.0, 1.0, 1)],
        "station_id int, month_beginning string, avg_weekday_rides double, avg_saturday_rides double, avg_sunday_holiday_rides double, monthtotal int",
    )
    curve = spark.createDataFrame([(0, 0.5), (24, 9.0)], "hour int, ridership_ratio double")
    got = {(r.station_id, r.day_type): r.expected_riders for r in transit.expected_riders(seed, curve).collect()}
    assert got == {(1, "weekday"): 10, (1, "saturday"): 1, (1, "sunday"): 2, (2, "weekday"): 3, (2, "saturday"): 0, (2, "sunday"): 0}


def test_only_one_whole_json_object_counts(spark):
    # Made-up payloads: broken in ways that lenient parsers accept.
    texts = ["{'a':1}", '{"a":1}x}', '{"a":1} {"b":2}', '{"a":1}xyz', '{"a":{"b":[1]}} ', '{"a":1,"a":2}', "{}", "[1]", '{"a":1', '{"a":1,}', '{"a":1},"b":2', '{"crime_id":"1"},"z":"q"']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(payloads.is_json_object("t")).collect()] == [False, False, False, False, True, True, True, False, False, False, False, False]
    assert rows.select(payloads.payload_keys("t")).collect()[5][0] == ["a"]
    ids = spark.createDataFrame([('{"crime_id":"7"}',), ('{"crime_id":7}',), ('{"crime_id":null}',), ("{}",), ('{"crime_id":"1","a":1,"a":2}',)], "t string")
    assert [r[0] for r in ids.select(payloads.is_json_string_field("t", "crime_id")).collect()] == [True, False, False, False, True]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up texts that CSV files often lose.
    texts = ["  ", " lead", "trail ", "\\N", "\\", "\\\\n", "a\nb", "a\r\nb\n", 'q"uo"te', '"', "", None, "a,b", "\\n"]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("t", T.StringType())])
    spark.createDataFrame(list(enumerate(texts)), schema).write.json(f"{scratch}/json")
    got = json_lines_to_csv(spark, f"{scratch}/json", f"{scratch}/csv", schema)
    assert [r.t for r in got.orderBy("i").collect()] == texts


def test_text_that_does_not_fit_its_declared_type_is_counted(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("place", T.IntegerType()), T.StructField("open", T.BooleanType()), T.StructField("name", T.StringType())])
    rows = [("1", "", "TRUE", "a"), ("x", "2.5.1", "yes", ""), (None, None, None, None), (" 7 ", "99999999999", "false", "b")]
    got = conform_schema(spark.createDataFrame(rows, "id string, place string, open string, name string"), schema, nullable=["place"])
    assert [tuple(r) for r in got.collect()] == [(1, None, True, "a", 0), (None, None, None, None, 4), (None, None, None, None, 3), (7, None, False, "b", 1)]


def test_compaction_ignores_copies(spark):
    rows = [("t", 0, 1, None, b"x", t(0))] * 3 + [("t", 0, 2, b"k", b"y", t(0))] * 2
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    assert sorted(r.offset for r in compact_log(log).collect()) == [1, 2]

"""Reports on small made-up rows whose answers are known: ties, busy keys, missing parts and borders between slices."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rillet.plans import listening, ridership, service, visitors

UTC = dt.timezone.utc
HOUR = 3_600_000


def at(ms: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


def ms(time: dt.datetime) -> int:
    return int(time.timestamp() * 1000)


def test_weather_holds_until_the_next_reading_hours_later(spark):
    readings = spark.createDataFrame([(at(10), 0, 1, 50.0, "rain"), (at(10), 0, 2, None, None), (at(5 * HOUR), 0, 3, 60.0, "rain")], "timestamp timestamp, partition int, offset bigint, temperature double, status string")
    riders = spark.createDataFrame([(ms(at(9)), 2), (ms(at(10)), 3), (ms(at(5 * HOUR - 1)), 4), (ms(at(5 * HOUR)), 5), (ms(at(90 * HOUR)), 6)], "timestamp bigint, riders bigint")
    got = {tuple(r) for r in ridership.riders_per_weather(riders, readings).collect()}
    assert got == {("sunny", 1, 2, 70.0, 70.0), (None, 2, 7, None, None), ("rain", 2, 11, 60.0, 60.0)}
    assert {tuple(r) for r in ridership.riders_per_weather(riders, readings.limit(0)).collect()} == {("sunny", 5, 20, 70.0, 70.0)}


def test_no_riders_differs_from_no_such_day(spark):
    expected = spark.createDataFrame([(s, d, 8, e) for s, e in ((1, 10), (2, 0)) for d in ("weekday", "saturday", "sunday")], "station_id int, day_type string, hour int, expected_riders bigint")
    monday, saturday = ms(at(8 * HOUR)), ms(at((5 * 24 + 8) * HOUR))
    riders = spark.createDataFrame([(monday, 1, 6), (monday + 24 * HOUR, 1, 4), (saturday, 9, 5)], "timestamp bigint, station_id int, riders bigint")
    got = {(r.station_id, r.day_type): (r.observed_riders, r.ratio) for r in ridership.observed_against_expected(riders, expected).collect()}
    assert got == {(1, "weekday"): (5.0, 0.5), (1, "saturday"): (0.0, 0.0), (1, "sunday"): (None, None), (2, "weekday"): (0.0, None), (2, "saturday"): (0.0, None), (2, "sunday"): (None, None)}


def test_riders_board_the_first_train_of_their_line(spark):
    arrivals = spark.createDataFrame([(1, "red", "A", 100, 0, 2), (1, "red", "B", 100, 0, 1), (1, "blue", "C", 50, 0, 3), (1, "red", "A", 5 * HOUR, 0, 4)], "station_id int, line string, train_id string, timestamp bigint, partition int, offset bigint")
    riders = spark.createDataFrame([(40, 1, "red", 3), (100, 1, "red", 1), (101, 1, "red", 2), (60, 1, "blue", 7), (10, 1, "red", 0)], "timestamp bigint, station_id int, line string, riders bigint")
    got = {(r.line, r.train_id): (r.arrivals, r.riders, r.mean_wait_seconds, r.longest_wait_seconds) for r in ridership.boarded_trains(riders, arrivals).collect()}
    late = (5 * HOUR - 101) / 1000
    assert got == {("red", "B"): (1, 4, 0.045, 0.06), ("red", "A"): (2, 2, late, late), ("blue", "C"): (1, 0, None, None), ("blue", None): (0, 7, None, None)}


def test_fleet_numbers_have_no_gaps_and_are_never_cut(spark):
    # A thousand and one trains of one line, many of them first seen at the same time.
    trains = spark.range(1001).select(F.lit("blue").alias("line"), F.format_string("t%04d", F.lit(1000) - F.col("id")).alias("train_id"), ((F.col("id") / 7).cast("bigint") * HOUR).alias("timestamp"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    arrivals = trains.withColumns({"station_id": F.lit(1), "direction": F.lit("a"), "train_status": F.lit("in_service")})
    got = service.roster(arrivals.unionByName(arrivals.withColumns({"timestamp": F.lit(9999 * HOUR), "station_id": F.lit(2)}))).collect()
    assert {r.train_id: r.fleet_id for r in got} == {f"t{1000 - i:04d}": f"BL{i:03d}" for i in range(1001)}
    assert {(r.station_id, r.arrivals) for r in got} == {(2, 2)}


def test_fastest_journeys_chain_many_legs(spark):
    chain = [(i, i + 1, 2.0) for i in range(12)] + [(0, 6, 11.0), (0, 6, 20.0), (12, 0, 1.0), (50, 51, 3.0)]
    got = {(r[0], r[1]): r[2] for r in service.fastest_journeys(spark.createDataFrame(chain, "from_station_id int, to_station_id int, seconds double")).collect()}
    assert (got[0, 12], got[0, 5], got[11, 10], got[50, 51]) == (23.0, 10.0, 22.0, 3.0)
    assert len(got) == 13 * 12 + 1
    assert all(got[a, c] <= got[a, b] + got[b, c] for a, b in got for c in range(13) if (b, c) in got and (a, c) in got)


def test_spells_cross_slices_and_split_on_ties(spark):
    rows = [("u", 1, 0, i, "free", "Home", None) for i in range(3)] + [("u", 1, 9 * HOUR, 0, "free", "NextSong", 2.5), ("u", None, 9 * HOUR, 0, "paid", "NextSong", None), ("", 1, 0, 0, "free", "NextSong", 1.0)]
    df = spark.createDataFrame(rows, "userId string, sessionId bigint, ts bigint, itemInSession bigint, level string, page string, length double")
    got = [(r.spell_no, r.level, r.first_page, r.last_page, r.songs, r.listened_seconds) for r in listening.level_spells(df).orderBy("spell_no").collect()]
    assert got == [(1, "free", "Home", "Home", 0, 0.0), (2, "paid", "NextSong", "NextSong", 1, 0.0), (3, "free", "NextSong", "NextSong", 1, 2.5)]


def test_plays_run_through_quiet_hours_and_end_before_the_next_begins(spark):
    plays = [(0, 1000), (1000, 2000), (1000, 4 * HOUR + 500), (5 * HOUR, 5 * HOUR + 1000)]
    got = listening.hourly_concurrency(spark.createDataFrame(plays, "begin bigint, end bigint")).orderBy("hour_start")
    got = [tuple(r) for r in got.selectExpr("unix_millis(hour_start)", "plays_started", "peak", "unix_millis(peak_time)", "played_seconds").collect()]
    assert got == [(0, 3, 2, 1000, 3601.0), *[(h * HOUR, 0, 1, h * HOUR, 3600.0) for h in (1, 2, 3)], (4 * HOUR, 0, 1, 4 * HOUR, 0.5), (5 * HOUR, 1, 1, 5 * HOUR, 1.0)]


def test_purchases_are_credited_to_the_latest_click_within_the_hour(spark):
    hour = 3_600_000_000
    clicks = spark.createDataFrame([(0, 0, 1, "a", "u"), (0, 0, 2, "b", "u"), (hour, 0, 3, "a", None), (2 * hour + 1, 0, 4, "c", "v")], "time bigint, partition int, offset bigint, uri string, user string")
    buys = [(0, "EUR", 5, "u"), (hour, "EUR", None, "u"), (hour, "USD", None, "u"), (hour, None, 9, "u"), (hour + 1, "EUR", 100, "u"), (2 * hour, "EUR", 1, "v"), (hour, "EUR", 1, None)]
    purchases = spark.createDataFrame([(t, 0, i, c, a, u) for i, (t, c, a, u) in enumerate(buys)], "time bigint, partition int, offset bigint, currency string, amount int, user string")
    texts = spark.createDataFrame([("b", "page b"), ("z", "never clicked")], "uri string, description string")
    got = {r.uri: tuple(r)[1:] for r in visitors.conversions(clicks, purchases, texts).collect()}
    assert got == {"a": (2, 1, 0, {}, None), "b": (1, 1, 4, {"EUR": 5, "USD": 0}, "page b"), "c": (1, 1, 0, {}, None)}


def test_a_users_own_mask_groups_visitors(spark):
    # Made-up emails; the mask keeps the domain and refuses one address.
    rows = [("a@x.org", "p", 1), ("b@x.org", "p", 2), ("b@x.org", "q", 3), ("c@y.org", "p", 4), ("nobody", "p", 5), (None, "p", 6)]
    clicks = spark.createDataFrame([(e, u, at(t)) for e, u, t in rows], "email string, uri string, record_time timestamp")
    got = visitors.masked_activity(clicks, lambda email: email.split("@")[1] if "@" in email else None)
    assert {tuple(r)[:3] for r in got.collect()} == {("x.org", 3, 2), ("y.org", 1, 1), (None, 1, 1)}
    assert {r.visitor_id for r in visitors.masked_activity(clicks.where("email = 'a@x.org'").union(spark.createDataFrame([(" A@X.org ", "p", at(1))], clicks.schema))).collect()} == {visitors.email_digest("a@x.org")}


@pytest.mark.parametrize("instant", [0, 9_999, 10_000, 75_000, 200_000])
def test_overlapping_windows_at_any_instant(spark, instant):
    times = [("a", 0, 1), ("a", 9_999, 2), ("a", 10_000, 4), ("a", 75_000, None), ("b", 12_000, 8), ("b", 70_000, 16)]
    clicks = spark.createDataFrame([(u, at(t), n) for u, t, n in times], "uri string, record_time timestamp, number int")
    want = {}
    for uri in "ab":
        seen = [(t, n or 0) for u, t, n in times if u == uri and t <= instant]
        if seen:
            latest = max(t for t, _ in seen)
            totals = [sum(n for t, n in seen if start <= t < start + 60_000) for start in (latest // 10_000 * 10_000, instant // 10_000 * 10_000)]
            want[uri] = (latest, latest // 10_000 * 10_000, *totals)
    got = visitors.hopping_totals_at(clicks, at(instant)).selectExpr("uri", "unix_millis(latest_click)", "unix_millis(window_start)", "current_total", "total_at_instant").collect()
    assert {r[0]: (r[1] - ms(at(0)), r[2] - ms(at(0)), r[3], r[4]) for r in got} == want


def test_versions_tied_with_their_successor_draw_no_clicks(spark):
    versions = spark.createDataFrame([("a", 1, "x", at(10)), ("a", 2, None, at(10)), ("a", 3, "y", at(9 * HOUR))], "uri string, change_seq bigint, description string, changed_at timestamp")
    clicks = [("a", 9, "u@x"), ("a", 10, "u@x"), ("a", 8 * HOUR, " U@x"), ("a", 9 * HOUR, None), ("b", 1, "u@x")]
    clicks = spark.createDataFrame([(u, at(t), e) for u, t, e in clicks], "uri string, record_time timestamp, email string")
    got = {(r.uri, r.change_seq): (r.clicks, r.visitors, r.live_to is None) for r in visitors.version_clicks(versions, clicks).collect()}
    assert got == {("a", 1): (0, 0, False), ("a", 2): (2, 1, False), ("a", 3): (1, 0, True), ("a", None): (1, 1, False), ("b", None): (1, 1, True)}

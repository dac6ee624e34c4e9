"""User functions, SQL over chained views, and the unbounded stream-stream join."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillet.functions.udfs import apply_udf, sql_with_functions
from rillet.plans.activity import UTC_HOUR_FUNCTION_DDL


def test_apply_udf_defaults_to_string(spark):
    df = spark.createDataFrame([(1,), (None,), (12,)], "n int")
    out = apply_udf(df, lambda n: None if n is None else f"#{n:03d}", ["n"], "label")
    assert out.schema["label"].dataType.simpleString() == "string"
    assert [r.label for r in out.orderBy(F.col("n").asc_nulls_first()).collect()] == [None, "#001", "#012"]


def test_sql_over_chained_views_with_functions(spark):
    events = spark.createDataFrame([("u1", 3_600_000 * 25, "NextSong"), ("u2", 5, "Home"), ("u1", 3_600_000 * 2, "NextSong")], "userId string, ts bigint, page string")
    songs = events.where(F.col("page") == "NextSong")
    out = sql_with_functions(
        spark,
        "SELECT shout(userId) AS who, utc_hour_of_millis(ts) AS hour FROM plays ORDER BY hour",
        {"activity_events": events, "plays": songs},
        functions={"shout": (lambda s: s.upper(), "string")},
        sql_functions=[UTC_HOUR_FUNCTION_DDL],
    )
    assert [(r.who, r.hour) for r in out.collect()] == [("U1", 1), ("U1", 2)]

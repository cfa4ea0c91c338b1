"""Edge cases of the column expressions: fingerprints, durations, validity, exact sums."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.fingerprint import as_text, fingerprint
from cairn.functions.money import exact_sum, rounded_exact_mean
from cairn.functions.timecols import duration_minutes, epoch_seconds, iso_weekday, month_start
from cairn.plans.silver import invalid_reason, is_valid


def test_fingerprint_null_and_null_text_collide(spark):
    df = spark.createDataFrame([("a", None), ("a", "NULL")], "x string, y string")
    got = df.select(fingerprint([(F.col("x"), T.StringType()), (F.col("y"), T.StringType())]).alias("h")).collect()
    expected = "b603b11a1c2c31c609da22a00d26983bd97726a2a6c04ab1feb0db18cb10e9c9"
    assert [r.h for r in got] == [expected, expected]
    assert hashlib.sha256(b"a||NULL").hexdigest() == expected


def _plain(v: float) -> str:
    """Shortest round-trip digits (Python's repr) written without an exponent."""
    text = format(Decimal(repr(v)), "f")
    return text if "." in text else text + ".0"


def test_double_text_is_plain_shortest(spark):
    values = [2.5, 20.0, 1e7, 1.5e7, 1e-4, 0.00123, -2.4299999999999997, 123456789.125, 1 / 60, 0.001, 1e21,
              -3e-9, 1.2345678901234567e-5, 1.2345678901234567e20, 261443.02, -0.21000000000000002, 4284.133333333333]
    df = spark.createDataFrame([(v,) for v in values] + [(float("nan"),), (None,)], "x double")
    got = [r.t for r in df.select(as_text(F.col("x"), T.DoubleType()).alias("t")).collect()]
    assert got == [_plain(v) for v in values] + ["NaN", "NULL"]
    assert got[2] == "10000000.0" and got[4] == "0.0001"
    for text, v in zip(got, values):
        assert float(text) == v


def test_timestamp_text_drops_trailing_zeros(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 10, 0, 0, 500000),), (dt.datetime(2023, 1, 1, 10, 0, 0),)], "t timestamp_ntz"
    )
    got = [r.s for r in df.select(as_text(F.col("t"), T.TimestampNTZType()).alias("s")).collect()]
    assert got == ["2023-01-01 10:00:00.5", "2023-01-01 10:00:00"]


def _trip(spark, rows):
    return spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, dist double, amt double")


def test_duration_cuts_each_end_to_seconds(spark):
    base = dt.datetime(2023, 3, 12, 10, 0, 0)
    rows = [
        (base, base + dt.timedelta(minutes=30), 2.0, 10.0),
        (base + dt.timedelta(microseconds=900000), base + dt.timedelta(seconds=1, microseconds=100000), 2.0, 10.0),
        (base + dt.timedelta(microseconds=900000), base + dt.timedelta(microseconds=100000), 2.0, 10.0),
        (base, base - dt.timedelta(minutes=1), 2.0, 10.0),
        (None, base, 2.0, 10.0),
        # a wall-clock time in a daylight-saving gap of some zones: no shift applies
        (dt.datetime(2023, 3, 12, 1, 50), dt.datetime(2023, 3, 12, 3, 10), 1.0, 1.0),
    ]
    got = [r.m for r in _trip(spark, rows).select(duration_minutes(F.col("p"), F.col("d")).alias("m")).collect()]
    assert got[0] == 30.0
    assert math.isclose(got[1], 1 / 60)
    assert got[2] == 0.0
    assert got[3] == -1.0
    assert got[4] is None
    assert got[5] == 80.0


def test_epoch_seconds_floor_before_1970(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 500000),)], "t timestamp_ntz")
    assert df.select(epoch_seconds(F.col("t")).alias("s")).first().s == -1


def test_validity_rules(spark):
    b = dt.datetime(2023, 1, 1, 10, 0, 0)
    e = b + dt.timedelta(minutes=30)
    rows = [
        (b, e, 2.0, 10.0),
        (None, e, 2.0, 10.0),
        (b, None, 2.0, 10.0),
        (b, b - dt.timedelta(minutes=1), 2.0, 10.0),
        (b, b, 2.0, 10.0),
        (b, e, -1.0, -1.0),
        (b, e, 0.0, 0.0),
        (b, e, None, None),
        (b, e, None, -5.0),
        (b, e, float("nan"), 10.0),
    ]
    df = _trip(spark, rows).select(
        is_valid(F.col("p"), F.col("d"), F.col("dist"), F.col("amt")).alias("v"),
        invalid_reason(F.col("p"), F.col("d"), F.col("dist"), F.col("amt")).alias("r"),
    )
    got = [(r.v, r.r) for r in df.collect()]
    assert got == [
        (True, None),
        (False, "pickup_null"),
        (False, "dropoff_null"),
        (False, "dropoff_before_pickup"),
        (True, None),
        (False, "negative_distance"),
        (True, None),
        (True, None),
        (False, "negative_amount"),
        (True, None),
    ]


def test_exact_sum_and_rounded_mean(spark):
    df = spark.createDataFrame(
        [("a", 0.1), ("a", 0.2), ("a", None), ("b", 1.005), ("b", 1.005), ("c", None), ("d", float("nan")), ("d", 1.0),
         ("e", -0.005), ("e", -0.01)],
        "g string, x double",
    )
    got = {
        r.g: (r.s, r.m)
        for r in df.groupBy("g").agg(exact_sum(F.col("x")).alias("s"), rounded_exact_mean(F.col("x")).alias("m")).collect()
    }
    assert got["a"] == (0.3, 0.15)
    assert got["b"][0] == 2.02 and got["b"][1] == 1.01
    assert got["c"] == (None, None)
    assert math.isnan(got["d"][0]) and math.isnan(got["d"][1])
    assert got["e"][1] == -0.01


def test_month_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59, 999999),)], "t timestamp_ntz")
    r = df.select(month_start(F.col("t")).alias("m"), iso_weekday(F.col("t")).alias("w")).first()
    assert r.m == dt.datetime(2024, 2, 1)
    assert r.w == 4


def test_time_columns_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2023, 3, 12, 1, 50), dt.datetime(2023, 3, 12, 3, 10))], "p timestamp_ntz, d timestamp_ntz"
        )
        r = df.select(
            duration_minutes(F.col("p"), F.col("d")).alias("m"), month_start(F.col("p")).alias("mo")
        ).first()
        assert r.m == 80.0
        assert r.mo == dt.datetime(2023, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_large_finite_values_stay_in_sums_and_means(spark):
    for big in (1e19, 1e300):
        df = spark.createDataFrame([(big,), (2.0,)], "v double")
        total, mean = df.agg(exact_sum(F.col("v")), rounded_exact_mean(F.col("v"))).first()
        assert math.isclose(total, big) and math.isclose(mean, big / 2)

"""Column expressions: parsing, clock arithmetic, labels and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalwise.functions import (
    daypart,
    hour_boundaries_between,
    hour_start,
    parse_date,
    parse_decimal,
    parse_local_time,
    precip_bucket,
    round_ratio_1dp,
    seconds_between,
    temp_bucket,
    week_start,
)
from pedalwise.functions.timeparts import epoch_micros


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


@pytest.mark.parametrize("text, expected", [
    ("2025-01-02 03:04:05", dt.datetime(2025, 1, 2, 3, 4, 5)),
    ("2025-01-02T03:04", dt.datetime(2025, 1, 2, 3, 4)),
    ("  2025-01-02 03:04:05.5 ", dt.datetime(2025, 1, 2, 3, 4, 5, 500000)),
    ("2025-01-02", dt.datetime(2025, 1, 2)),
    ("2025-02-30 01:00:00", None),
    ("2025-01-02 24:00:00", None),
    ("01/17/2025 08:05", None),
    ("1736100305", None),
    ("2025", None),
    ("2025-1-2 03:04:05", None),
    ("not-a-time", None),
    ("", None),
    (None, None),
])
def test_parse_local_time(spark, text, expected):
    assert one(spark, parse_local_time("v"), text) == expected


@pytest.mark.parametrize("text, expected", [
    ("41.88", 41.88), ("-87.6", -87.6), ("0", 0.0), (" 1.5 ", 1.5), ("n/a", None), ("-", None),
    ("", None), (None, None), ("1e5", None),
])
def test_parse_decimal(spark, text, expected):
    assert one(spark, parse_decimal("v"), text) == expected


def test_parse_date(spark):
    assert one(spark, parse_date("v"), " 2025-01-20 ") == dt.date(2025, 1, 20)
    assert one(spark, parse_date("v"), "2025-02-30") is None
    assert one(spark, parse_date("v"), "not-a-date") is None


def _pair(spark, a, b):
    return spark.createDataFrame([(a, b)], "a string, b string").select(
        parse_local_time("a").alias("a"), parse_local_time("b").alias("b"))


def test_hour_boundaries_count_floored_hours(spark):
    df = _pair(spark, "2022-01-15 10:59:00", "2022-01-16 11:00:00")
    assert df.select(hour_boundaries_between("a", "b")).first()[0] == 25
    df = _pair(spark, "2022-01-15 10:00:00", "2022-01-16 10:59:00")
    assert df.select(hour_boundaries_between("a", "b")).first()[0] == 24


def test_seconds_are_floored_before_the_difference(spark):
    df = _pair(spark, "2025-01-01 10:00:00.9", "2025-01-01 10:01:00.1")
    assert df.select(seconds_between("a", "b")).first()[0] == 60


def test_hour_start_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    df = _pair(spark, "2022-03-13 02:30:00", "2022-03-13 02:30:00")
    assert df.select(hour_start("a")).first()[0] == dt.datetime(2022, 3, 13, 2)


@pytest.mark.parametrize("n, d, expected", [
    (1525, 100, 15.3), (1524, 100, 15.2), (-1525, 100, -15.3), (2, 3, 0.7), (0, 5, 0.0),
    (1, 0, None),
])
def test_round_ratio_half_away_from_zero(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(round_ratio_1dp("n", "d")).first()[0] == expected


@pytest.mark.parametrize("hour, label", [
    (0, "overnight"), (5, "overnight"), (6, "morning"), (11, "morning"), (12, "afternoon"),
    (17, "afternoon"), (18, "evening"), (22, "evening"), (23, "overnight"),
])
def test_daypart(spark, hour, label):
    assert one(spark, daypart("v"), hour, "v int") == label


@pytest.mark.parametrize("temp, label", [(4.9, "cold"), (5.0, "mild"), (17.9, "mild"),
                                         (18.0, "warm"), (None, "warm")])
def test_temp_bucket(spark, temp, label):
    assert one(spark, temp_bucket("v"), temp, "v double") == label


@pytest.mark.parametrize("mm, label", [(0.0, "none"), (2.4, "light"), (2.5, "heavy"),
                                       (None, "heavy")])
def test_precip_bucket(spark, mm, label):
    assert one(spark, precip_bucket("v"), mm, "v double") == label


def test_week_start_is_monday(spark):
    got = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 6),)], "v date") \
        .select(week_start("v")).collect()
    assert [r[0] for r in got] == [dt.date(2024, 12, 30), dt.date(2025, 1, 6)]


def test_week_start_of_null(spark):
    assert one(spark, week_start(F.col("v")), None, "v date") is None


def test_seconds_ignore_the_hour_that_the_zone_skips(spark):
    got = spark.sql("select timestamp_ntz'2025-03-09 01:59:59.5' a, timestamp_ntz'2025-03-09 02:30:00' b").select(
        seconds_between("a", "b"), epoch_micros("b") - epoch_micros("a")).first()
    assert tuple(got) == (1801, 1_800_500_000)

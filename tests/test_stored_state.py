"""Hard input lines, odd service answers and stores reopened by a new process."""

from __future__ import annotations

import pytest

from pedalwise.operators.graph import connected_components, weighted_pagerank
from pedalwise.plans import marts
from pedalwise.sources import context


def test_error_object_is_no_holiday_list(spark):
    """The answers are made up for the test."""
    rows = [(1, "2025-01-01 00:00:00", '[{"date":"2025-01-01","name":"New Year"}]'),
            (2, "2025-01-02 00:00:00", '{"error":"limit"}')]
    payloads = spark.createDataFrame(rows, "payload_id long, at string, body string").selectExpr(
        "payload_id", "cast(at as timestamp_ntz) requested_at", "2025 year", "'US' country", "200 status_code", "body")
    span = spark.sql("select date'2025-01-01' start_date, date'2025-06-30' end_date")
    assert [tuple(r) for r in context.holidays_for_span(payloads, span).collect()] == [("2025-01-01", "New Year")]


def test_weather_numbers_keep_their_text_and_ties_give_one_payload(spark):
    """The answers are made up for the test."""
    body = ('{"hourly":{"time":["2025-01-01T00:00","2025-01-01T01:00"],"temperature_2m":[1.50, -0.0001],'
            '"precipitation":[0,null],"wind_speed_10m":[1e2,3],"apparent_temperature":[1,2]}}')
    payloads = spark.createDataFrame([(1, 200, body.replace("1.50", "9")), (2, 200, body)],
                                     "payload_id long, status_code int, body string").selectExpr(
        "*", "timestamp_ntz'2025-02-01 00:00:00' requested_at")
    got = [tuple(r)[:4] for r in context.latest_good_weather(payloads).collect()]
    assert got == [("2025-01-01T00:00", "1.50", "0", "1e2"), ("2025-01-01T01:00", "-0.0001", None, "3")]


def test_published_mart_is_read_by_name_in_another_session(spark, small_dir):
    want = marts.daily_demand_job(spark, small_dir).count()
    assert spark.newSession().table("daily_demand").count() == want > 0


def test_long_chain_is_one_component_and_unfinished_ranks_raise(spark):
    nodes = spark.range(12).selectExpr("id as node")
    chain = spark.range(11).selectExpr("id as a", "id + 1 as b")
    assert {r.component_id for r in connected_components(nodes, chain).collect()} == {0}
    with pytest.raises(RuntimeError):
        weighted_pagerank(chain.selectExpr("a src", "b dst", "1 weight"), max_checks=1)

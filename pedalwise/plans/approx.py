"""Approximate statistics with stated error bounds.

Sketches merge map-side, so a day or month holding a large share of the
trips still costs one small sketch per task. Heavy hitters are counted
exactly instead: station ids form a small fixed set, so an exact count per
station is cheaper than any sketch and has no error at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions import RIDER_TYPES, month_start
from pedalwise.plans.marts import staged_inputs
from pedalwise.sources.tables import store_step

# Quantile sketch accuracy: rank error at most n / accuracy (here 0.01%).
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the distinct-count sketch; the guaranteed
# 5% bound is five standard deviations.
DISTINCT_RSD = 0.01
# Stations with at least 1% of departures must be reported and none below
# 0.9%; the exact share is compared with this floor between the two.
REPORT_FLOOR_PCT = 0.95


def approx_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile minutes per rider type."""
    t = trips.filter(F.col("member_casual").isin(*RIDER_TYPES))
    g = t.groupBy("member_casual").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_duration_min", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"))
    return g.select("member_casual", "trips", F.col("_q")[0].alias("p50_min"),
                    F.col("_q")[1].alias("p90_min"), F.col("_q")[2].alias("p99_min"))


def approx_distinct_stations_daily(trips: DataFrame) -> DataFrame:
    """Trips and estimated distinct start stations per day."""
    return trips.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("start_station_id", DISTINCT_RSD).cast("double")
        .alias("approx_start_stations"))


def approx_distinct_od_pairs_monthly(trips: DataFrame) -> DataFrame:
    """Trips and estimated distinct ordered station pairs per month."""
    t = trips.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    return t.groupBy(month_start("trip_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("start_station_id", "end_station_id"), DISTINCT_RSD)
        .cast("double").alias("approx_pairs"))


def approx_top_start_stations(trips: DataFrame) -> DataFrame:
    """Start stations with at least 1% of departures, with their share."""
    t = trips.filter(F.col("start_station_id").isNotNull())
    per_station = store_step(t.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("n")), "departures")
    # One number, the total of departures, is brought to the driver.
    total = per_station.agg(F.sum("n")).first()[0] or 0
    # With no departures there are no station rows and the share is unused.
    share = F.lit(100.0) * F.col("n") / F.lit(float(max(total, 1)))
    out = per_station.select("start_station_id", share.alias("est_share_pct"))
    return out.filter(F.col("est_share_pct") >= REPORT_FLOOR_PCT)


def approx_duration_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate trip-length quantiles."""
    return approx_duration_quantiles(staged_inputs(spark, source_dir)[0])


def approx_distinct_stations_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct start stations per day."""
    return approx_distinct_stations_daily(staged_inputs(spark, source_dir)[0])


def approx_distinct_od_pairs_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct routes per month."""
    return approx_distinct_od_pairs_monthly(staged_inputs(spark, source_dir)[0])


def approx_top_start_stations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter start stations."""
    return approx_top_start_stations(staged_inputs(spark, source_dir)[0])

"""Weather context reports: coverage, sensitivity of demand, re-ingestion.

Trip-side inputs are the per-hour ride counts (one small table), joined
with staged weather, which is bounded by the hours of the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions import (
    exact_mean,
    daypart,
    exact_sum,
    is_weekend,
    month_start,
    pct,
    parse_decimal,
    parse_local_time,
    weather_state,
)
from pedalwise.operators.joins import bounded_broadcast
from pedalwise.plans.marts import (
    daily_demand,
    daypart_demand,
    hourly_trip_counts,
    staged_inputs,
    stored_hourly_counts,
)
from pedalwise.plans.staging import stage_weather
from pedalwise.sources.context import trip_span
from pedalwise.sources.schemas import WEATHER_READINGS
from pedalwise.sources.tables import new_work_dir, read_growing_table, read_table

# Width of the temperature bands, degrees C.
TEMP_BAND_WIDTH = 2
# Rider types a demand fit is made for.
FIT_RIDER_TYPES = ("member", "casual")
# Residual standard deviations beyond which a date is out of the ordinary.
ANOMALY_DEVIATIONS = 3


def _hours_with_weather(counts: DataFrame, weather: DataFrame) -> DataFrame:
    w = bounded_broadcast(weather.select(F.col("weather_hour").alias("trip_hour"), "temp_c",
                                         "precip_mm", F.lit(True).alias("_matched")))
    return counts.join(w, "trip_hour", "left")


def _rides_per_hour_by(counts: DataFrame, weather: DataFrame, label: F.Column,
                       name: str) -> DataFrame:
    c = _hours_with_weather(counts, weather).withColumn(name, label)
    rides = c.groupBy(name, "member_casual").agg(F.sum("rides").cast("long").alias("rides"))
    hours = c.groupBy(F.col(name).alias("_k")).agg(F.count_distinct("trip_hour").alias("hours"))
    out = rides.join(hours, rides[name].eqNullSafe(hours["_k"])).drop("_k")
    return out.select(name, "member_casual", "rides", "hours",
                      (F.col("rides") / F.col("hours")).alias("rides_per_hour"))


def rain_vs_dry_hours(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides per hour in wet, dry and unknown-weather hours by rider type."""
    return _rides_per_hour_by(counts, weather, weather_state("precip_mm"), "weather_state")


def hourly_temperature_response(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides per hour across two-degree temperature bands by rider type."""
    band = (F.floor(F.col("temp_c") / TEMP_BAND_WIDTH) * TEMP_BAND_WIDTH).cast("int")
    return _rides_per_hour_by(counts, weather, band, "temp_band")


def _fit_days(daily: DataFrame) -> DataFrame:
    """Days that a demand fit rests on: rides ``y``, temperature ``x1`` and
    precipitation ``x2`` per rider type."""
    d = daily.filter(F.col("member_casual").isin(*FIT_RIDER_TYPES)
                     & F.col("avg_temp_c").isNotNull() & F.col("total_precip_mm").isNotNull())
    return d.groupBy("member_casual", "trip_date").agg(
        F.sum("rides").cast("double").alias("y"), F.first("avg_temp_c").alias("x1"),
        F.first("total_precip_mm").alias("x2"))


def weather_demand_fit(daily: DataFrame) -> DataFrame:
    """Least-squares fit of daily rides on mean temperature and total
    precipitation, per rider type, with R squared.

    Solved in closed form from centred sums of the per-day table (two small
    aggregations). With fewer than three days, or when the two regressors
    do not determine a unique fit, coefficients and R squared are NULL.
    """
    d = _fit_days(daily)
    means = d.groupBy("member_casual").agg(
        F.count(F.lit(1)).alias("days"), F.avg("y").alias("my"), F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"))
    c = d.join(means, "member_casual").select(
        "member_casual", "days", "my", "m1", "m2",
        (F.col("y") - F.col("my")).alias("cy"), (F.col("x1") - F.col("m1")).alias("c1"),
        (F.col("x2") - F.col("m2")).alias("c2"))
    s = c.groupBy("member_casual", "days", "my", "m1", "m2").agg(
        F.sum(F.col("c1") * F.col("c1")).alias("s11"), F.sum(F.col("c2") * F.col("c2")).alias("s22"),
        F.sum(F.col("c1") * F.col("c2")).alias("s12"), F.sum(F.col("c1") * F.col("cy")).alias("s1y"),
        F.sum(F.col("c2") * F.col("cy")).alias("s2y"), F.sum(F.col("cy") * F.col("cy")).alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("days") >= 3) & (det > F.lit(1e-9) * F.col("s11") * F.col("s22")) & (det > 0)
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    fit = s.select("member_casual", "days", "my", "m1", "m2", "syy", "s1y", "s2y",
                   F.when(unique, b1).alias("temp_coef"), F.when(unique, b2).alias("precip_coef"))
    ss_res = F.col("syy") - F.col("temp_coef") * F.col("s1y") - F.col("precip_coef") * F.col("s2y")
    return fit.select(
        "member_casual", F.col("days").cast("long"),
        (F.col("my") - F.col("temp_coef") * F.col("m1") - F.col("precip_coef") * F.col("m2"))
        .alias("intercept"),
        "temp_coef", "precip_coef",
        F.when(F.col("syy") > 0, F.lit(1.0) - ss_res / F.col("syy")).alias("r_squared"))


def demand_anomalies(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Dates whose rides are far from what their weather lets expect.

    Every date of the span is checked for each fitted rider type, also those
    without rides, which show gaps in the data. ``daily`` is the daily demand;
    dates on which nobody rode take their weather from all staged hours. It is
    read several times and should be a stored table.
    """
    fit = weather_demand_fit(daily).filter(F.col("temp_coef").isNotNull())
    predicted = F.col("intercept") + F.col("temp_coef") * F.col("x1") + F.col("precip_coef") * F.col("x2")
    residual = F.col("y") - predicted
    spread = _fit_days(daily).join(fit, "member_casual").groupBy(
        "member_casual", "days", "intercept", "temp_coef", "precip_coef").agg(
        F.sum(residual * residual).alias("ss")).withColumn(
        "residual_sd", F.when(F.col("days") > 3, F.sqrt(F.col("ss") / (F.col("days") - 3))))

    dates = daily.agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi")).filter(
        F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("trip_date"))
    rides = [F.sum(F.when(F.col("member_casual") == t, F.col("rides"))).alias(t) for t in FIT_RIDER_TYPES]
    ridden = daily.groupBy("trip_date").agg(
        *rides, F.first("avg_temp_c").alias("t"), F.first("total_precip_mm").alias("p"), F.lit(True).alias("ridden"))
    all_hours = daily_weather_summary(weather).select(
        F.col("weather_date").alias("trip_date"), "avg_temp_c", "total_precip_mm")
    days = dates.join(ridden, "trip_date", "left").join(all_hours, "trip_date", "left").select(
        "trip_date", F.when(F.col("ridden"), F.col("t")).otherwise(F.col("avg_temp_c")).alias("x1"),
        F.when(F.col("ridden"), F.col("p")).otherwise(F.col("total_precip_mm")).alias("x2"),
        F.inline(F.array(*[F.struct(F.lit(t).alias("member_casual"), F.coalesce(t, F.lit(0)).alias("rides"))
                           for t in FIT_RIDER_TYPES])))
    out = days.join(spread, "member_casual", "left").withColumn("predicted_rides", predicted)
    deviation = F.when(F.col("residual_sd") != 0,
                       (F.col("rides") - F.col("predicted_rides")) / F.col("residual_sd"))
    return out.withColumn("deviation", deviation).select(
        "trip_date", "member_casual", "rides", "predicted_rides", "residual_sd", "deviation",
        (F.abs("deviation") > ANOMALY_DEVIATIONS).alias("is_anomaly"))


def weather_coverage_gaps(span: DataFrame, counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Whole local hours of the trip span without a weather reading, with
    the trips that started in each. The hour grid is bounded by the span."""
    grid = span.select(F.explode(F.sequence(
        F.col("start_date").cast("timestamp_ntz"),
        F.timestamp_add("HOUR", F.lit(23), F.col("end_date").cast("timestamp_ntz")),
        F.expr("INTERVAL 1 HOUR"))).alias("missing_hour"))
    have = bounded_broadcast(weather.select(F.col("weather_hour").alias("missing_hour")))
    gaps = grid.join(have, "missing_hour", "left_anti")
    per_hour = counts.groupBy(F.col("trip_hour").alias("missing_hour")).agg(
        F.sum("rides").cast("long").alias("trips_in_hour"))
    out = gaps.join(per_hour, "missing_hour", "left")
    return out.select("missing_hour",
                      F.coalesce(F.col("trips_in_hour"), F.lit(0)).cast("long").alias("trips_in_hour"))


def trips_without_weather(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Per date, trips whose start hour has no staged weather row."""
    c = _hours_with_weather(counts, weather)
    g = c.groupBy(F.col("trip_hour").cast("date").alias("trip_date")).agg(
        F.sum("rides").cast("long").alias("rides"),
        F.sum(F.when(F.col("_matched").isNull(), F.col("rides")).otherwise(0)).cast("long")
        .alias("unmatched_rides"))
    return g.select("trip_date", "rides", "unmatched_rides",
                    (100.0 * F.col("unmatched_rides") / F.col("rides")).alias("unmatched_pct"))


def weather_reingest_changes(raw_weather: DataFrame) -> DataFrame:
    """Hours loaded more than once: copies, distinct versions, ingestion
    range, temperature spread and the temperature staging keeps."""
    names = ("temp_c", "precip_mm", "wind_kmh", "feels_like_c")
    typed = raw_weather.select(
        parse_local_time("weather_time").alias("weather_hour"),
        *[parse_decimal(s).alias(n) for s, n in zip(WEATHER_READINGS, names)], "_ingested_at")
    typed = typed.filter(F.col("weather_hour").isNotNull())
    g = typed.groupBy("weather_hour").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*names)).alias("distinct_versions"),
        F.min("_ingested_at").cast("timestamp_ntz").alias("first_ingested_at"),
        F.max("_ingested_at").cast("timestamp_ntz").alias("last_ingested_at"),
        (F.max("temp_c") - F.min("temp_c")).alias("temp_spread"))
    g = g.filter(F.col("copies") >= 2)
    kept = stage_weather(raw_weather).select("weather_hour", F.col("temp_c").alias("kept_temp_c"))
    return g.join(kept, "weather_hour", "left")


def daily_weather_summary(weather: DataFrame) -> DataFrame:
    """Daily weather over every staged hour, whether or not trips ran."""
    return weather.groupBy(F.col("weather_hour").cast("date").alias("weather_date")).agg(
        F.count(F.lit(1)).alias("hours"), exact_mean("temp_c").alias("avg_temp_c"),
        F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c"),
        exact_sum("precip_mm").alias("total_precip_mm"), exact_mean("wind_kmh").alias("avg_wind_kmh"),
        F.count_if(F.col("precip_mm") > 0).alias("wet_hours"))


def matched_rain_effect(span: DataFrame, counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides in wet hours against the mean of comparable dry hours: those of
    the same month, hour of day and kind of day (weekend or not).

    Comparing like with like keeps the season and the commute out of the
    figure. Hours without rides count as zero. Wet hours without a dry match
    are only counted. All inputs are per hour, so nothing here grows with trips.
    """
    at = F.col("trip_hour")
    wet = F.when(F.col("precip_mm") > 0, True).when(F.col("precip_mm") == 0, False)
    hours = weather.select(F.col("weather_hour").alias("trip_hour"), wet.alias("wet")).filter(
        (at == F.date_trunc("hour", at)) & F.col("wet").isNotNull()
        & at.cast("date").between(span.select("start_date").scalar(), span.select("end_date").scalar()))
    kind = {"month": month_start(at), "hour": F.hour(at), "weekend": is_weekend(at)}
    ridden = counts.filter(F.col("member_casual").isin(*FIT_RIDER_TYPES))
    slots = (hours.withColumns(kind).withColumn("member_casual", F.explode(F.array(*map(F.lit, FIT_RIDER_TYPES))))
             .join(ridden, ["trip_hour", "member_casual"], "left")
             .withColumn("rides", F.coalesce("rides", F.lit(0))))
    alike = slots.groupBy(*kind, "member_casual").agg(
        F.avg(F.when(~F.col("wet"), F.col("rides"))).alias("dry_mean"),
        F.count_if(F.col("wet")).alias("wet_hours"),
        F.sum(F.when(F.col("wet"), F.col("rides"))).alias("rides")).filter(F.col("wet_hours") > 0)
    matched = F.col("dry_mean").isNotNull()

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(matched, value)), F.lit(0))

    return alike.groupBy(daypart("hour").alias("daypart"), "member_casual").agg(
        total(F.col("wet_hours")).alias("wet_hours"),
        F.sum(F.when(matched, 0).otherwise(F.col("wet_hours"))).alias("unmatched_hours"),
        total(F.col("rides")).alias("rides"),
        total(F.col("dry_mean") * F.col("wet_hours")).cast("double").alias("expected_rides")).withColumn(
        "change_pct", pct(F.col("rides") - F.col("expected_rides"), "expected_rides"))


def daypart_weather_sensitivity(daypart: DataFrame) -> DataFrame:
    """Average rides per date-daypart slot by precipitation bucket."""
    g = daypart.groupBy("daypart", "precip_bucket", "member_casual").agg(
        F.count_distinct("trip_date").alias("slots"), F.sum("rides").cast("long").alias("rides"),
        F.avg("avg_temp_c").alias("avg_temp_c"))
    return g.select("daypart", "precip_bucket", "member_casual", "slots", "rides",
                    (F.col("rides") / F.col("slots")).alias("avg_rides_per_slot"), "avg_temp_c")


# ----------------------------------------------------------------- jobs

def rain_vs_dry_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides per hour by weather state."""
    trips, weather, _ = staged_inputs(spark, source_dir)
    return rain_vs_dry_hours(stored_hourly_counts(trips), weather)


def hourly_temperature_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides per hour by temperature band."""
    trips, weather, _ = staged_inputs(spark, source_dir)
    return hourly_temperature_response(stored_hourly_counts(trips), weather)


def weather_demand_fit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand regressed on temperature and precipitation."""
    trips, weather, holidays = staged_inputs(spark, source_dir)
    return weather_demand_fit(daily_demand(stored_hourly_counts(trips), weather, holidays))


def demand_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates with unexpected demand."""
    trips, weather, holidays = staged_inputs(spark, source_dir)
    path = f"{new_work_dir(spark, 'demand-anomalies')}/daily"
    daily_demand(stored_hourly_counts(trips), weather, holidays).write.parquet(path)
    return demand_anomalies(spark.read.parquet(path), weather)


def weather_coverage_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Span hours without a weather reading."""
    trips, weather, _ = staged_inputs(spark, source_dir)
    span = trip_span(read_growing_table(spark, source_dir, "raw_trips"))
    return weather_coverage_gaps(span, hourly_trip_counts(trips), weather)


def trips_without_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per date that found no weather reading."""
    trips, weather, _ = staged_inputs(spark, source_dir)
    return trips_without_weather(hourly_trip_counts(trips), weather)


def weather_reingest_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours loaded more than once and how they changed."""
    return weather_reingest_changes(read_table(spark, source_dir, "raw_weather"))


def daily_weather_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather over all staged hours."""
    return daily_weather_summary(stage_weather(read_table(spark, source_dir, "raw_weather")))


def daypart_weather_sensitivity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rain sensitivity per daypart."""
    trips, weather, _ = staged_inputs(spark, source_dir)
    return daypart_weather_sensitivity(daypart_demand(stored_hourly_counts(trips), weather))


def matched_rain_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of rain on rides, like hours compared."""
    trips, weather, _ = staged_inputs(spark, source_dir)
    span = trip_span(read_growing_table(spark, source_dir, "raw_trips"))
    return matched_rain_effect(span, hourly_trip_counts(trips), weather)

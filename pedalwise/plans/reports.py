"""Demand reports over staged trips: calendar trends and trip lengths.

Every report starts with one map-side-combined aggregation of the trips
down to a small table (per date, hour or whole second), and all further
work - windows, joins, ratios - runs on that small table. Durations are
carried as whole seconds, bounded by the 24-hour rule to about 90,000
distinct values per group, which makes exact percentiles cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.functions import (
    day_name,
    haversine_km,
    is_weekend,
    month_start,
    pct,
    trip_temp_bucket,
    week_start,
)
from pedalwise.functions.timeparts import epoch_micros
from pedalwise.operators.joins import bounded_broadcast
from pedalwise.operators.quantiles import exact_percentiles
from pedalwise.plans.marts import (
    daily_demand,
    duration_seconds,
    enrich_trips,
    staged_inputs,
    stored_hourly_counts,
)

# Duration bins of the histogram, in minutes; trips of the last bin's start
# or longer share that bin.
HISTOGRAM_BIN_MIN = 5
HISTOGRAM_LAST_BIN_MIN = 120
# Percentiles of trip length.
DURATION_QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
# Speed above which a straight-line trip is implausible for a bicycle, km/h.
MAX_PLAUSIBLE_KMH = 40.0
HOUR_US = 3_600_000_000


def _count(name: str = "rides") -> F.Column:
    return F.count(F.lit(1)).alias(name)


def daily_rides(trips: DataFrame) -> DataFrame:
    """Rides per (trip_date, member_casual); NULL rider type is a group."""
    return trips.groupBy("trip_date", "member_casual").agg(_count())


# ------------------------------------------------------------- calendar

def monthly_rides(trips: DataFrame) -> DataFrame:
    """Rides, mean minutes and total hours per month, rider and bike type."""
    g = trips.groupBy(month_start("trip_date").alias("month"), "member_casual",
                      "rideable_type").agg(_count(), F.sum(duration_seconds()).alias("_secs"))
    return g.select("month", "member_casual", "rideable_type", "rides",
                    (F.col("_secs") / (F.col("rides") * 60.0)).alias("avg_duration_min"),
                    (F.col("_secs") / 3600.0).alias("total_hours"))


def weekly_rides(trips: DataFrame) -> DataFrame:
    """Rides per ISO week (Monday start) and rider type, with active days."""
    d = daily_rides(trips)
    return d.groupBy(week_start("trip_date").alias("week_start"), "member_casual").agg(
        F.sum("rides").cast("long").alias("rides"),
        F.count(F.lit(1)).alias("active_days"))


def _weekday_days(trips: DataFrame) -> DataFrame:
    """Number of calendar dates per weekday between the first and last
    trip date (both included), whether or not they had rides."""
    span = trips.agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi"))
    dates = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return dates.groupBy(day_name("d").alias("day_of_week")).agg(F.count(F.lit(1)).alias("days"))


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Average rides per weekday and start hour by rider type."""
    g = trips.groupBy("day_of_week", F.hour("started_at").alias("hour_of_day"),
                      "member_casual").agg(_count())
    days = bounded_broadcast(_weekday_days(trips))
    out = g.join(days, "day_of_week", "left")
    return out.select("day_of_week", "hour_of_day", "member_casual", "rides",
                      F.col("days").cast("long"), (F.col("rides") / F.col("days")).alias(
                          "avg_rides_per_day"))


def peak_hour_per_day(trips: DataFrame) -> DataFrame:
    """Per date and rider type, the start hour with most rides (earliest on
    a tie). Picked with an aggregate of (rides, -hour), not a window."""
    per_hour = trips.groupBy("trip_date", "member_casual",
                             F.hour("started_at").alias("hour")).agg(_count())
    best = F.max(F.struct(F.col("rides"), (-F.col("hour")).alias("neg_hour")))
    g = per_hour.groupBy("trip_date", "member_casual").agg(
        F.sum("rides").cast("long").alias("day_rides"), best.alias("_best"))
    return g.select("trip_date", "member_casual", "day_rides",
                    (-F.col("_best.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("_best.rides").alias("peak_rides"))


def _day_number(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def rolling_7day_rides(trips: DataFrame) -> DataFrame:
    """Daily rides with the trailing seven-calendar-day total and mean.

    A range window over day numbers counts calendar days, so days without
    trips count as zero and are never replaced by earlier dates. The window
    runs over the small per-day table, one partition per rider type.
    """
    d = daily_rides(trips).withColumn("_day", _day_number("trip_date"))
    w = Window.partitionBy("member_casual").orderBy("_day").rangeBetween(-6, 0)
    out = d.withColumn("rides_7d", F.sum("rides").over(w).cast("long"))
    return out.select("trip_date", "member_casual", "rides", "rides_7d",
                      (F.col("rides_7d") / 7.0).alias("avg_7d"))


def day_over_day_change(trips: DataFrame) -> DataFrame:
    """Daily rides compared with the previous calendar day (0 when none)."""
    d = daily_rides(trips).withColumn("_day", _day_number("trip_date"))
    w = Window.partitionBy("member_casual").orderBy("_day").rangeBetween(-1, -1)
    out = d.withColumn("prev_rides", F.coalesce(F.sum("rides").over(w), F.lit(0)).cast("long"))
    change = F.col("rides") - F.col("prev_rides")
    return out.select("trip_date", "member_casual", "rides", "prev_rides",
                      change.alias("change"),
                      F.when(F.col("prev_rides") != 0,
                             100.0 * change / F.col("prev_rides")).alias("pct_change"))


def holiday_effect(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Average daily rides on holidays, weekends and weekdays by rider type."""
    d = daily_rides(trips)
    hol = bounded_broadcast(holidays.select(F.col("holiday_date").alias("trip_date"),
                                            F.lit(True).alias("_hol")))
    typed = d.join(hol, "trip_date", "left").withColumn(
        "day_type", F.when(F.col("_hol"), "holiday")
        .when(is_weekend("trip_date"), "weekend").otherwise("weekday"))
    days = typed.groupBy("day_type").agg(F.count_distinct("trip_date").alias("days"))
    g = typed.groupBy("day_type", "member_casual").agg(F.sum("rides").cast("long").alias("rides"))
    out = g.join(days, "day_type")
    return out.select("day_type", "member_casual", "rides", "days",
                      (F.col("rides") / F.col("days")).alias("avg_rides_per_day"))


def rideable_type_mix(trips: DataFrame) -> DataFrame:
    """Share of each bike type within each rider type, in percent."""
    g = trips.groupBy("member_casual", "rideable_type").agg(_count())
    total = F.sum("rides").over(Window.partitionBy("member_casual"))
    return g.select("member_casual", "rideable_type", "rides",
                    (100.0 * F.col("rides") / total).alias("share_pct"))


def member_share_daily(trips: DataFrame) -> DataFrame:
    """Daily member and casual counts and the member share of the two."""
    mc = F.col("member_casual")
    g = trips.groupBy("trip_date").agg(
        _count("total_rides"), F.count_if(mc == "member").alias("member_rides"),
        F.count_if(mc == "casual").alias("casual_rides"))
    both = F.col("member_rides") + F.col("casual_rides")
    return g.select("trip_date", "total_rides", "member_rides", "casual_rides",
                    F.when(both > 0, F.col("member_rides") / both).alias("member_share"))


def rides_by_weather_bucket(daily: DataFrame) -> DataFrame:
    """Demand per day by the day's temperature and precipitation buckets."""
    g = daily.groupBy("temp_bucket", "precip_bucket", "member_casual").agg(
        F.count_distinct("trip_date").alias("days"), F.sum("rides").cast("long").alias("rides"))
    return g.select("temp_bucket", "precip_bucket", "member_casual", "days", "rides",
                    (F.col("rides") / F.col("days")).alias("avg_rides_per_day"))


# ------------------------------------------------------------ durations

def _per_second(trips: DataFrame, *keys: str | F.Column) -> DataFrame:
    return trips.groupBy(*keys, duration_seconds().alias("secs")).agg(F.count(F.lit(1)).alias("n"))


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Exact interpolated trip-length percentiles by rider and bike type."""
    ps = _per_second(trips, "member_casual", "rideable_type")
    g = ps.groupBy("member_casual", "rideable_type").agg(
        F.sum("n").cast("long").alias("trips"),
        F.percentile("secs", list(DURATION_QUANTILES), F.col("n")).alias("_q"))
    names = [f"p{int(round(q * 100)):02d}_min" for q in DURATION_QUANTILES]
    return g.select("member_casual", "rideable_type", "trips",
                    *[(F.col("_q")[i] / 60.0).alias(n) for i, n in enumerate(names)])


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per five-minute duration bin and rider type (120+ one bin)."""
    secs = duration_seconds()
    bin_secs = HISTOGRAM_BIN_MIN * 60
    start = F.when(secs >= HISTOGRAM_LAST_BIN_MIN * 60, F.lit(HISTOGRAM_LAST_BIN_MIN)).otherwise(
        F.floor(secs / bin_secs) * HISTOGRAM_BIN_MIN)
    return trips.groupBy("member_casual", start.cast("int").alias("bucket_start_min")).agg(
        _count("trips"))


def hourly_duration_profile(trips: DataFrame) -> DataFrame:
    """Rides, mean and exact median minutes per start hour and rider type:
    short commute trips against long leisure trips through the day."""
    ps = _per_second(trips, F.hour("started_at").alias("hour_of_day"), "member_casual")
    g = ps.groupBy("hour_of_day", "member_casual").agg(
        F.sum("n").cast("long").alias("rides"),
        F.sum(F.col("secs") * F.col("n")).alias("_secs"),
        F.percentile("secs", 0.5, F.col("n")).alias("_median_secs"))
    return g.select("hour_of_day", "member_casual", "rides",
                    (F.col("_secs") / (F.col("rides") * 60.0)).alias("avg_duration_min"),
                    (F.col("_median_secs") / 60.0).alias("median_duration_min"))


def route_travel_time(trips: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile minutes of every ordered
    pair of stations, with the number of trips behind them."""
    pair = ["start_station_id", "end_station_id"]
    g = _per_second(trips.dropna(subset=pair), *pair).groupBy(*pair).agg(
        F.sum("n").cast("long").alias("trips"), F.percentile("secs", [0.5, 0.9], F.col("n")).alias("_q"))
    return g.select(*pair, "trips", (F.col("_q")[0] / 60.0).alias("median_min"),
                    (F.col("_q")[1] / 60.0).alias("p90_min"))


def fleet_in_use_hourly(trips: DataFrame) -> DataFrame:
    """Most and mean trips in progress per clock hour and bike type.

    A trip counts in every hour it touches, its end excluded. Within an hour
    arrivals and departures are summed per moment first, so the running count
    of a busy hour is ordered over its distinct moments, not over its trips.
    """
    t = trips.select("rideable_type", epoch_micros("started_at").alias("a"), epoch_micros("ended_at").alias("b"))
    touched = F.sequence(F.floor(F.col("a") / HOUR_US), F.floor((F.col("b") - 1) / HOUR_US))
    t = t.where("a < b").select("rideable_type", "a", "b", F.explode(touched).alias("h"))
    start = F.col("h") * HOUR_US
    moves = F.inline(F.array(
        F.struct(F.greatest("a", start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("b", start + HOUR_US).alias("at"), F.lit(-1).alias("change"))))
    moments = t.select("h", "rideable_type", moves).groupBy("h", "rideable_type", "at").agg(
        F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("h", "rideable_type").orderBy("at"))
    # A trip's time within the hour is its end less its start, so the summed
    # moments, signed by arrival or departure, give the time in progress.
    g = moments.withColumn("in_use", so_far).groupBy("h", "rideable_type").agg(
        F.max("in_use").alias("peak_in_use"), F.sum(-F.col("change") * (F.col("at") - start)).alias("_us"))
    hour = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("h").cast("int"))
    return g.select(hour.alias("hour"), "rideable_type", "peak_in_use",
                    (F.col("_us") / HOUR_US).alias("mean_in_use"))


def _with_distance(trips: DataFrame) -> DataFrame:
    coords = ["start_lat", "start_lng", "end_lat", "end_lng"]
    all_known = F.col(coords[0]).isNotNull()
    for c in coords[1:]:
        all_known = all_known & F.col(c).isNotNull()
    t = trips.filter(all_known)
    return t.withColumn("distance_km", haversine_km(*coords))


def trip_distance_stats(trips: DataFrame) -> DataFrame:
    """Straight-line distance per rider type: mean, exact median, total.

    Distances are continuous, so the median uses the size-checked exact
    percentile operator: a rider type with very many distinct distances is
    ranked across many tasks instead of one.
    """
    t = _with_distance(trips)
    sums = t.groupBy("member_casual").agg(
        F.count(F.lit(1)).alias("trips_with_coords"), F.sum("distance_km").alias("total_km"))
    med = exact_percentiles(t, ["member_casual"], "distance_km", [0.5]).select(
        F.col("member_casual").alias("_mc"), F.col("q0").alias("median_km"))
    out = sums.join(med, sums["member_casual"].eqNullSafe(med["_mc"]), "left")
    return out.select("member_casual", "trips_with_coords",
                      (F.col("total_km") / F.col("trips_with_coords")).alias("avg_km"),
                      "median_km", "total_km")


def speed_outliers(trips: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH) -> DataFrame:
    """Trips whose straight-line speed is above ``max_kmh``."""
    t = _with_distance(trips)
    speed = F.col("distance_km") / (F.col("trip_duration_min") / 60.0)
    return t.select("ride_id", "distance_km", "trip_duration_min", speed.alias("speed_kmh")) \
        .filter(F.col("speed_kmh") > max_kmh)


def electric_dockless_share(trips: DataFrame) -> DataFrame:
    """Per month and bike type, trips starting or ending off-station."""
    a, b = F.col("start_station_id").isNull(), F.col("end_station_id").isNull()
    g = trips.groupBy(month_start("trip_date").alias("month"), "rideable_type").agg(
        _count("trips"), F.count_if(a).alias("no_start_station"),
        F.count_if(b).alias("no_end_station"), F.count_if(a | b).alias("_either"))
    return g.select("month", "rideable_type", "trips", "no_start_station", "no_end_station",
                    pct("_either", "trips").alias("dockless_pct"))


def station_missing_daily(trips: DataFrame) -> DataFrame:
    """Daily share of trips without a start station name."""
    g = trips.groupBy("trip_date").agg(
        _count("trips"), F.count_if("station_missing").alias("station_missing_trips"))
    return g.select("trip_date", "trips", "station_missing_trips",
                    pct("station_missing_trips", "trips").alias("missing_pct"))


def temperature_duration_effect(enriched: DataFrame) -> DataFrame:
    """Trip length by the start hour's temperature class and rider type."""
    ps = _per_second(enriched, trip_temp_bucket("temp_c").alias("temp_bucket"), "member_casual")
    g = ps.groupBy("temp_bucket", "member_casual").agg(
        F.sum("n").cast("long").alias("rides"),
        F.sum(F.col("secs") * F.col("n")).alias("_secs"),
        F.percentile("secs", 0.5, F.col("n")).alias("_median_secs"))
    return g.select("temp_bucket", "member_casual", "rides",
                    (F.col("_secs") / (F.col("rides") * 60.0)).alias("avg_duration_min"),
                    (F.col("_median_secs") / 60.0).alias("median_duration_min"))


# ----------------------------------------------------------------- jobs

def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_inputs(spark, source_dir)[0]


def monthly_rides_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend table."""
    return monthly_rides(_trips(spark, source_dir))


def weekly_rides_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly rides with active days."""
    return weekly_rides(_trips(spark, source_dir))


def weekday_hour_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday by hour heat map."""
    return weekday_hour_profile(_trips(spark, source_dir))


def peak_hour_per_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Busiest start hour per date and rider type."""
    return peak_hour_per_day(_trips(spark, source_dir))


def rolling_7day_rides_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day rides."""
    return rolling_7day_rides(_trips(spark, source_dir))


def day_over_day_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day change in rides."""
    return day_over_day_change(_trips(spark, source_dir))


def holiday_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides on holidays, weekends and weekdays."""
    trips, _, holidays = staged_inputs(spark, source_dir)
    return holiday_effect(trips, holidays)


def rideable_type_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bike-type shares per rider type."""
    return rideable_type_mix(_trips(spark, source_dir))


def member_share_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily member share."""
    return member_share_daily(_trips(spark, source_dir))


def rides_by_weather_bucket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand by weather bucket."""
    trips, weather, holidays = staged_inputs(spark, source_dir)
    return rides_by_weather_bucket(daily_demand(stored_hourly_counts(trips), weather, holidays))


def duration_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact trip-length percentiles."""
    return duration_percentiles(_trips(spark, source_dir))


def duration_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-minute duration histogram."""
    return duration_histogram(_trips(spark, source_dir))


def hourly_duration_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip length by start hour and rider type."""
    return hourly_duration_profile(_trips(spark, source_dir))


def route_travel_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel time per station pair."""
    return route_travel_time(_trips(spark, source_dir))


def fleet_in_use_hourly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes on the road per hour."""
    return fleet_in_use_hourly(_trips(spark, source_dir))


def trip_distance_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line distance statistics."""
    return trip_distance_stats(_trips(spark, source_dir))


def speed_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with implausible speed."""
    return speed_outliers(_trips(spark, source_dir))


def electric_dockless_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Off-station trips per month and bike type."""
    return electric_dockless_share(_trips(spark, source_dir))


def station_missing_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of trips without a start station name."""
    return station_missing_daily(_trips(spark, source_dir))


def temperature_duration_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip length by start-hour temperature."""
    return temperature_duration_effect(enrich_trips(*staged_inputs(spark, source_dir)))

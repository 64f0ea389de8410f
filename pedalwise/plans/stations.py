"""Station reports: departures, flows, routes and the station dimension.

The station set is small and fixed while trips grow, so each report first
counts trips per station (or station pair) with map-side partial
aggregation - a lakefront station holding a large share of departures
then costs one partial row per task - and ranks, joins and medians run on
those per-station tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.functions import haversine_km, hour_start, month_start, pct
from pedalwise.operators.joins import bounded_broadcast
from pedalwise.operators.quantiles import exact_percentiles
from pedalwise.plans.marts import duration_seconds, staged_inputs
from pedalwise.sources.tables import new_work_dir, read_table

TOP_STATIONS_PER_MONTH = 10
TOP_ROUTES = 20
# Grid for nearest-station lookups. No point of a cell is farther from its
# centre than half a cell north plus half a cell east at the equator.
CELLS_PER_DEGREE = 100
CELL_RADIUS_KM = 111.2 / CELLS_PER_DEGREE


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


def station_daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and date, split by rider type."""
    mc = F.col("member_casual")
    return trips.filter(F.col("start_station_id").isNotNull()).groupBy(
        "start_station_id", "trip_date").agg(
        _count("departures"), F.count_if(mc == "member").alias("member_departures"),
        F.count_if(mc == "casual").alias("casual_departures"))


def station_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Hourly departures, arrivals and net flow (arrivals - departures).

    A trip departs in its start hour and arrives in the hour of its end,
    which may fall on a later date. Both sides are counted in one pass:
    each trip yields a departure and an arrival event.
    """
    events = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("trip_hour").alias("hour"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 hour_start("ended_at").alias("hour"), F.lit(0).alias("dep"),
                 F.lit(1).alias("arr")))).alias("e")).select("e.*")
    g = events.filter(F.col("station_id").isNotNull()).groupBy("station_id", "hour").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    return g.select("station_id", "hour", "departures", "arrivals",
                    (F.col("arrivals") - F.col("departures")).alias("net_flow"))


def station_daily_inventory(trips: DataFrame) -> DataFrame:
    """Daily departures, arrivals, net flow and its running total per
    station: how far each station's bike count drifts without rebalancing.

    A trip departs on its start date and arrives on the date it ends. The
    running total is a window over the per-station-day table, whose rows per
    station are bounded by the days of the span.
    """
    events = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("trip_date").alias("date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("ended_at").cast("date").alias("date"), F.lit(0).alias("dep"),
                 F.lit(1).alias("arr")))).alias("e")).select("e.*")
    g = events.filter(F.col("station_id").isNotNull()).groupBy("station_id", "date").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    net = F.col("arrivals") - F.col("departures")
    upto = Window.partitionBy("station_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return g.select("station_id", "date", "departures", "arrivals", net.alias("net_flow"),
                    F.sum(net).over(upto).cast("long").alias("cumulative_net_flow"))


def station_rebalancing_moves(hourly_flow: DataFrame) -> DataFrame:
    """Fewest bike moves per date that even out every station's net flow.

    A date's surplus bikes, lined up by station id, go to its missing places,
    lined up likewise. Each station covers a stretch of its line, and a move is
    a stretch where neither side changes, so one ordered pass over the ends of
    the stretches finds all moves without pairing stations. Bikes without a
    taker, or places without a giver, have a NULL station on the other side.
    """
    net = hourly_flow.groupBy(F.col("hour").cast("date").alias("date"), "station_id").agg(
        F.sum("net_flow").alias("net")).filter("net != 0")
    line = Window.partitionBy("date", F.col("net") > 0).orderBy("station_id")
    end = F.sum(F.abs("net")).over(line)
    ends = net.withColumn("end", end).select("date", (F.col("net") > 0).alias("gives"), F.inline(F.array(
        F.struct((F.col("end") - F.abs("net")).alias("at"), F.lit(True).alias("opens"), "station_id"),
        F.struct(F.col("end").alias("at"), F.lit(False).alias("opens"),
                 F.lit(None).cast("string").alias("station_id")))))
    order = Window.partitionBy("date").orderBy("at", "opens", "gives")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def current(gives: bool) -> F.Column:
        latest = F.last(F.when(F.col("gives") == gives, F.struct("station_id")), ignorenulls=True)
        return latest.over(so_far)["station_id"]

    moves = ends.select("date", current(True).alias("from_station_id"), current(False).alias("to_station_id"),
                        (F.lead("at").over(order) - F.col("at")).alias("bikes"))
    return moves.filter("bikes > 0")


def station_dock_utilisation(trips: DataFrame, capacity: DataFrame) -> DataFrame:
    """Use of each station's docks per day, and whether the day's trips fit.

    The balance is arrivals less departures since midnight. A swing between its
    lowest and highest value beyond the number of docks means that bikes must
    have been brought or taken by other means. Movements are summed per moment
    first, so a busy station's day is ordered over its moments, not its trips.
    """
    moves = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr"))))).filter(F.col("station_id").isNotNull())
    moments = moves.groupBy("station_id", F.col("at").cast("date").alias("date"), "at").agg(
        F.sum("dep").alias("dep"), F.sum("arr").alias("arr"))
    balance = F.sum(F.col("arr") - F.col("dep")).over(Window.partitionBy("station_id", "date").orderBy("at"))
    days = moments.withColumn("balance", balance).groupBy("station_id", "date").agg(
        F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"),
        (F.greatest(F.max("balance"), F.lit(0)) - F.least(F.min("balance"), F.lit(0))).alias("swing"))

    # Days and dock records of a station in one line: each day takes the last record before it.
    records = capacity.filter(F.col("station_id").isNotNull() & F.col("valid_from").isNotNull()
                              & F.col("docks").isNotNull()).select(
        "station_id", F.col("valid_from").cast("timestamp_ntz").alias("since"), "record_id",
        F.col("docks").alias("recorded"))
    line = days.withColumn("since", F.col("date").cast("timestamp_ntz")).unionByName(
        records, allowMissingColumns=True)
    latest = Window.partitionBy("station_id").orderBy("since", F.asc_nulls_last("record_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = line.withColumn("docks", F.last("recorded", ignorenulls=True).over(latest)).filter(
        F.col("date").isNotNull())
    movements = F.col("departures") + F.col("arrivals")
    return out.select("station_id", "date", "departures", "arrivals", F.col("docks").cast("int").alias("docks"),
                      F.when(F.col("docks") != 0, movements / F.col("docks")).alias("turnover"), "swing",
                      (F.col("swing") > F.col("docks")).alias("overrun"))


def top_start_stations(trips: DataFrame, k: int = TOP_STATIONS_PER_MONTH) -> DataFrame:
    """The ``k`` busiest start stations per month and rider type.

    Ranked on the per-station counts; the rank-then-filter shape lets Spark
    keep only the top ``k`` per group before the window's shuffle.
    """
    t = trips.filter(F.col("start_station_id").isNotNull()
                     & F.col("member_casual").isin("member", "casual"))
    g = t.groupBy(month_start("trip_date").alias("month"), "member_casual",
                  "start_station_id").agg(_count("departures"))
    w = Window.partitionBy("month", "member_casual").orderBy(
        F.desc("departures"), F.asc("start_station_id"))
    r = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("month", "member_casual", F.col("rank").cast("int"), "start_station_id",
                    "departures")


def od_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips per (start, end) station pair, round trips included."""
    t = trips.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    g = t.groupBy("start_station_id", "end_station_id").agg(
        _count("trips"), F.count_if(F.col("member_casual") == "member").alias("member_trips"),
        F.sum(duration_seconds()).alias("_secs"))
    return g.select("start_station_id", "end_station_id", "trips", "member_trips",
                    (F.col("_secs") / (F.col("trips") * 60.0)).alias("avg_duration_min"))


def top_od_pairs(pairs: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` most travelled routes between two different stations.

    A global top-k: Spark takes the top ``k`` of each partition before a
    single small merge, so nothing but ``k`` rows per task moves.
    """
    p = pairs.filter(F.col("start_station_id") != F.col("end_station_id"))
    top = p.orderBy(F.desc("trips"), "start_station_id", "end_station_id").limit(k)
    w = Window.orderBy(F.desc("trips"), "start_station_id", "end_station_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "start_station_id",
                      "end_station_id", "trips")


def round_trips_by_station(trips: DataFrame) -> DataFrame:
    """Share of each station's departures that return to it."""
    t = trips.filter(F.col("start_station_id").isNotNull())
    g = t.groupBy("start_station_id").agg(
        _count("trips"),
        F.count_if(F.col("end_station_id") == F.col("start_station_id")).alias("round_trips"))
    return g.select("start_station_id", "trips", "round_trips",
                    pct("round_trips", "trips").alias("round_trip_pct"))


def _station_names(trips: DataFrame) -> DataFrame:
    """(station_id, name, n): trimmed non-empty names paired with an id in
    either role, with how often they were paired."""
    pairs = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.col("start_station_name").alias("name")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("end_station_name").alias("name")))).alias("p")).select("p.*")
    pairs = pairs.filter(F.col("station_id").isNotNull() & F.col("name").isNotNull()
                         & (F.col("name") != ""))
    return pairs.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"))


def station_catalog(trips: DataFrame) -> DataFrame:
    """A station dimension derived from trips.

    Usual name = most frequent paired name (ties to the smallest); lat/lng
    = exact medians of departure coordinates (size-checked exact percentile
    operator, so a very busy station is ranked across many tasks).
    """
    names = _station_names(trips)
    w = Window.partitionBy("station_id").orderBy(F.desc("n"), F.asc("name"))
    usual = names.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "station_id", F.col("name").alias("station_name"))
    variants = names.groupBy("station_id").agg(F.count(F.lit(1)).alias("name_variants"))
    dep = trips.filter(F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id")).agg(_count("departures"))
    arr = trips.filter(F.col("end_station_id").isNotNull()).groupBy(
        F.col("end_station_id").alias("station_id")).agg(_count("arrivals"))

    def median_of(col: str) -> DataFrame:
        v = trips.filter(F.col("start_station_id").isNotNull()).select(
            F.col("start_station_id").alias("station_id"), col)
        return exact_percentiles(v, ["station_id"], col, [0.5]).select(
            "station_id", F.col("q0").alias(col.replace("start_", "")))

    nodes = dep.select("station_id").unionByName(arr.select("station_id")).distinct()
    out = (nodes.join(usual, "station_id", "left").join(variants, "station_id", "left")
           .join(dep, "station_id", "left").join(arr, "station_id", "left")
           .join(median_of("start_lat"), "station_id", "left")
           .join(median_of("start_lng"), "station_id", "left"))
    return out.select(
        "station_id", "station_name",
        F.coalesce(F.col("name_variants"), F.lit(0)).cast("long").alias("name_variants"),
        F.coalesce(F.col("departures"), F.lit(0)).cast("long").alias("departures"),
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("long").alias("arrivals"),
        "lat", "lng")


def dockless_nearest_station(trips: DataFrame, catalog: DataFrame) -> DataFrame:
    """The nearest known station of every trip end without a station id.

    Positions are read by grid cell. A station can only be the nearest of some
    point in a cell if it is at most two cell radii farther from the cell's
    centre than the centre's own nearest station, so each trip end is compared
    with those few alone, whatever the number of different positions. Both are
    NULL where a coordinate is unknown or no station has a position.
    """
    ends = trips.select("ride_id", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_station_id").alias("known_id"),
                 F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng"))
        for side in ("start", "end")]))).filter(F.col("known_id").isNull()).withColumns(
        {f"cell_{c}": F.floor(F.col(c) * CELLS_PER_DEGREE) for c in ("lat", "lng")})
    stations = catalog.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).agg(
        F.collect_list(F.struct("station_id", "lat", "lng"))).scalar()
    centre = [(F.col(f"cell_{c}") + 0.5) / CELLS_PER_DEGREE for c in ("lat", "lng")]
    from_centre = F.transform("stations", lambda s: F.struct(
        haversine_km(*centre, s["lat"], s["lng"]).alias("km"), s.alias("station")))
    cells = (ends.select("cell_lat", "cell_lng").dropna().distinct().withColumn("stations", stations)
             .select("cell_lat", "cell_lng", from_centre.alias("by_km"))
             .withColumn("reach", F.array_min("by_km")["km"] + 2 * CELL_RADIUS_KM)
             .select("cell_lat", "cell_lng", F.transform(
                 F.filter("by_km", lambda s: s["km"] <= F.col("reach")), lambda s: s["station"]).alias("near")))
    nearest = F.array_min(F.transform("near", lambda s: F.struct(
        haversine_km("lat", "lng", s["lat"], s["lng"]).alias("distance_km"), s["station_id"].alias("station_id"))))
    return (ends.join(bounded_broadcast(cells), ["cell_lat", "cell_lng"], "left")
            .withColumn("nearest", nearest).select("ride_id", "side", "nearest.station_id", "nearest.distance_km"))


def station_name_conflicts(trips: DataFrame) -> DataFrame:
    """Station ids known under two or more names, names in code-point order."""
    names = _station_names(trips)
    g = names.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("name")).alias("names"))
    return g.filter(F.col("name_count") >= 2)


def geo_bad_by_station(trips: DataFrame) -> DataFrame:
    """Per start station: trips, trips outside the area, unknown position."""
    return trips.groupBy("start_station_id").agg(
        _count("trips"), F.count_if(F.col("geo_bad")).alias("geo_bad_trips"),
        F.count_if(F.col("geo_bad").isNull()).alias("geo_unknown_trips"))


# ----------------------------------------------------------------- jobs

def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_inputs(spark, source_dir)[0]


def station_daily_departures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily departures per station."""
    return station_daily_departures(_trips(spark, source_dir))


def station_hourly_net_flow_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly net bike flow per station."""
    return station_hourly_net_flow(_trips(spark, source_dir))


def station_daily_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net flow and its running total per station."""
    return station_daily_inventory(_trips(spark, source_dir))


def top_start_stations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly top start stations per rider type."""
    return top_start_stations(_trips(spark, source_dir))


def od_pair_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per origin-destination pair."""
    return od_pair_counts(_trips(spark, source_dir))


def top_od_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most travelled routes."""
    return top_od_pairs(od_pair_counts(_trips(spark, source_dir)))


def round_trips_by_station_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip share per station."""
    return round_trips_by_station(_trips(spark, source_dir))


def _stored_trips(spark: SparkSession, source_dir: str, *more: str) -> DataFrame:
    """The columns that a catalog needs, and ``more``, stored once: its six
    branches all read the staged trips."""
    path = f"{new_work_dir(spark, 'station-trips')}/trips"
    _trips(spark, source_dir).select(
        "start_station_id", "start_station_name", "end_station_id", "end_station_name",
        "start_lat", "start_lng", *more).write.parquet(path)
    return spark.read.parquet(path)


def station_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The derived station dimension."""
    return station_catalog(_stored_trips(spark, source_dir))


def dockless_nearest_station_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest station of trip ends without one."""
    trips = _stored_trips(spark, source_dir, "ride_id", "end_lat", "end_lng")
    return dockless_nearest_station(trips, station_catalog(trips))


def station_rebalancing_moves_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bike moves that even out each day."""
    return station_rebalancing_moves(station_hourly_net_flow(_trips(spark, source_dir)))


def station_dock_utilisation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily dock use per station."""
    return station_dock_utilisation(_trips(spark, source_dir), read_table(spark, source_dir, "station_capacity"))


def station_name_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station ids with more than one name."""
    return station_name_conflicts(_trips(spark, source_dir))


def geo_bad_by_station_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-area and unknown positions per start station."""
    return geo_bad_by_station(_trips(spark, source_dir))

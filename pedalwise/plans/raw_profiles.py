"""Profiles of the raw trip load: spellings, duplicates, files, lateness.

These read the raw rows directly (repeats included) to verify loads and
to explain what staging later removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.functions import RIDER_TYPES, clean_label, month_start, parse_local_time
from pedalwise.operators.dedupe import keep_first
from pedalwise.operators.joins import bounded_broadcast
from pedalwise.plans.staging import (
    TYPED_TRIP_COLUMNS,
    rejection_reason,
    trip_order,
    type_trips,
    with_parsed_times,
)
from pedalwise.sources.landing import line_quality, line_text
from pedalwise.sources.schemas import TRIP_COLUMNS
from pedalwise.sources.tables import read_growing_table

# Forms of a raw time text, checked in this order; anything else is 'other'.
TIME_FORMS = (
    ("iso_space", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ("iso_t", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
    ("iso_fraction", r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.\d+$"),
)


def rider_type_spellings(raw: DataFrame) -> DataFrame:
    """Each raw rider-type text, its count, normalised form and acceptance."""
    g = raw.groupBy(F.col("member_casual").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    norm = clean_label("raw_value")
    return g.select("raw_value", "rows", norm.alias("normalized"),
                    F.when(norm.isNotNull(), norm.isin(*RIDER_TYPES)).alias("accepted"))


def duplicate_ride_report(raw: DataFrame) -> DataFrame:
    """Ride ids with two or more raw rows: copies, versions, files, starts.

    Repeated ids are found first from the id column alone; versions are then
    counted for their rows only. Distinct counts are planned by Spark as a
    two-level aggregation keyed first by (ride id, value), so a ride id with
    very many copies is still spread over many tasks.
    """
    start = parse_local_time("started_at")
    repeated = bounded_broadcast(raw.filter(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("ride_id"))
    return raw.join(repeated, "ride_id", "left_semi").groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*TRIP_COLUMNS)).alias("distinct_versions"),
        F.count_distinct("source_file").alias("files"),
        F.min(start).alias("first_start"), F.max(start).alias("last_start"))


def file_load_summary(raw: DataFrame) -> DataFrame:
    """Per loaded file: load time, rows, distinct rides, unparsed starts and
    the start-time range it carries."""
    start = parse_local_time("started_at")
    return raw.groupBy("source_file").agg(
        F.min("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ride_id").alias("distinct_ride_ids"),
        F.count_if(start.isNull()).alias("unparsed_start_rows"),
        F.min(start).alias("min_start"), F.max(start).alias("max_start"))


def repeated_file_deliveries(lines: DataFrame) -> DataFrame:
    """Landed trip files with the same lines as an earlier one, and how many
    rows they load once more.

    A file is told by its number of lines and 128 bits of hashes over each line
    and its place. Hashes combine in any order, so a large file is digested by
    many tasks and no file is gathered in one. Files that load no row are left out.
    """
    text = line_text()
    files = lines.groupBy(F.col("file_name").alias("source_file")).agg(
        F.min("landed_at").cast("timestamp_ntz").alias("landed_at"), F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("line_no", text)).alias("h1"),
        F.bit_xor(F.xxhash64(text, F.lit("|"), "line_no")).alias("h2"))
    loaded = line_quality(lines).filter("loaded_rows > 0").select("source_file", "loaded_rows")
    equal = Window.partitionBy("n", "h1", "h2").orderBy("landed_at", "source_file")
    original = F.first("source_file").over(equal)
    return files.join(loaded, "source_file").withColumn("original_file", original).filter(
        F.col("source_file") != F.col("original_file")).select(
        F.col("source_file").alias("file_name"), "landed_at", "original_file",
        F.col("loaded_rows").alias("doubled_rows"))


def late_trip_arrivals(raw: DataFrame) -> DataFrame:
    """How raw rows of each start month spread over load months."""
    start = parse_local_time("started_at")
    t = raw.select(month_start(start).alias("start_month"),
                   month_start("loaded_at").alias("load_month")).filter(
        F.col("start_month").isNotNull())
    g = t.groupBy("start_month", "load_month").agg(F.count(F.lit(1)).alias("rows"))
    months = ((F.year("load_month") - F.year("start_month")) * 12
              + F.month("load_month") - F.month("start_month"))
    return g.select("start_month", "load_month", "rows", months.cast("int").alias("months_late"))


def time_form(c: F.Column) -> F.Column:
    """Form class of a raw time text: null, iso_space, iso_t, iso_fraction
    or other."""
    expr = F.when(c.isNull(), "null")
    for name, pattern in TIME_FORMS:
        expr = expr.when(c.rlike(pattern), name)
    return expr.otherwise("other")


def timestamp_format_profile(raw: DataFrame) -> DataFrame:
    """Per time column and form: how many values and how many parse.

    Both columns are profiled in one scan (each row yields two values).
    """
    values = raw.select(F.explode(F.array(
        F.struct(F.lit("started_at").alias("column_name"), F.col("started_at").alias("v")),
        F.struct(F.lit("ended_at").alias("column_name"), F.col("ended_at").alias("v")),
    )).alias("x")).select("x.*")
    return values.groupBy("column_name", time_form(F.col("v")).alias("form")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_local_time("v").isNotNull()).alias("parseable_rows"))


def trip_file_recall(raw: DataFrame) -> DataFrame:
    """What withdrawing each loaded file alone would do to the staged trips:
    rides lost, gained and changed, and dates whose ride count changes.

    Only the file that holds a ride's kept copy matters to that ride, and
    without it the first copy of any other file takes its place. So the first
    copy per ride and file is chosen, then the first two of those per ride;
    staging is never repeated per file. Both choices drop rows before they
    shuffle, which keeps a ride id with very many copies small.
    """
    per_file = keep_first(with_parsed_times(raw), ["ride_id", "source_file"], trip_order())
    w = Window.partitionBy("ride_id").orderBy(*trip_order(["source_file"]))
    best = per_file.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= 2)
    staged = type_trips(best, keep=["source_file", "place"]).select(
        "ride_id", "source_file", "place",
        F.when(rejection_reason().isNull(), F.struct(*TYPED_TRIP_COLUMNS)).alias("trip"))
    now, then = F.col("now"), F.col("then")
    rides = staged.groupBy("ride_id").agg(
        F.max(F.when(F.col("place") == 1, F.struct("source_file", "trip"))).alias("first"),
        F.max(F.when(F.col("place") == 2, F.col("trip"))).alias("then")).select(
        "first.source_file", F.col("first.trip").alias("now"), "then")
    flags = [(now.isNotNull() & then.isNull()).alias("lost"), (now.isNull() & then.isNotNull()).alias("gained"),
             (now.isNotNull() & then.isNotNull() & ~now.eqNullSafe(then)).alias("changed")]
    no = F.lit(False)
    effects = rides.select("source_file", F.inline(F.array(
        F.struct(now["started_at"].cast("date").alias("day"), F.lit(-1).alias("rides"), *flags),
        F.struct(then["started_at"].cast("date").alias("day"), F.lit(1).alias("rides"),
                 no.alias("lost"), no.alias("gained"), no.alias("changed")))))
    files = raw.select("source_file").distinct().select(
        "source_file", F.lit(None).cast("date").alias("day"), F.lit(0).alias("rides"),
        no.alias("lost"), no.alias("gained"), no.alias("changed"))
    per_day = effects.union(files).groupBy("source_file", "day").agg(
        F.sum("rides").alias("rides"), *[F.count_if(F.col(c)).alias(c) for c in ("lost", "gained", "changed")])
    return per_day.groupBy("source_file").agg(
        *[F.sum(c).alias(f"rides_{c}") for c in ("lost", "gained", "changed")],
        F.count_if(F.col("day").isNotNull() & (F.col("rides") != 0)).alias("days_changed"))


# ----------------------------------------------------------------- jobs

def rider_type_spellings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rider-type spellings."""
    return rider_type_spellings(read_growing_table(spark, source_dir, "raw_trips"))


def duplicate_ride_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride ids loaded more than once."""
    return duplicate_ride_report(read_growing_table(spark, source_dir, "raw_trips"))


def file_load_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file load summary."""
    return file_load_summary(read_growing_table(spark, source_dir, "raw_trips"))


def repeated_file_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip files delivered again under another name."""
    return repeated_file_deliveries(read_growing_table(spark, source_dir, "landing_lines"))


def late_trip_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start month against load month."""
    return late_trip_arrivals(read_growing_table(spark, source_dir, "raw_trips"))


def timestamp_format_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms of the raw time texts."""
    return timestamp_format_profile(read_growing_table(spark, source_dir, "raw_trips"))


def trip_file_recall_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of withdrawing each loaded trip file."""
    return trip_file_recall(read_growing_table(spark, source_dir, "raw_trips"))

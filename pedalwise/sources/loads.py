"""Load and publish jobs of the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.plans.staging import stage_holidays
from pedalwise.sources import context
from pedalwise.sources.landing import data_lines, split_lines, split_trip_lines
from pedalwise.sources.schemas import WEATHER_READINGS
from pedalwise.sources.tables import (
    name_table,
    new_folder,
    new_work_dir,
    publish,
    publish_run,
    read_growing_table,
    read_table,
)

# Folder and columns, by position, of the CSV files behind each context table.
CONTEXT_FILES = {
    "raw_weather": ("landing/weather/", ("weather_time", *WEATHER_READINGS)),
    "raw_holidays": ("landing/holidays/", ("holiday_date", "holiday_name")),
}


def raw_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table, repeats and NULL rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.col("rows").cast("long")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_holidays_csv(holidays: DataFrame, path: str) -> DataFrame:
    """Write staged holidays as one CSV file with a header; return it read back.

    Dates are written as ISO text; fields with commas or quotes are quoted
    with inner quotes doubled; an empty name is written as a quoted empty
    field so it reads back as '' while a missing name reads back as NULL.
    The holiday list is small (a few rows per year), so one file is written.
    """
    out = holidays.select(F.date_format("holiday_date", "yyyy-MM-dd").alias("holiday_date"),
                          "holiday_name")
    (out.coalesce(1).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .csv(path))
    # Read back as written: only an unquoted empty field is NULL, so the
    # NULL marker is set to a text that never occurs in a field.
    return (holidays.sparkSession.read.schema("holiday_date string, holiday_name string")
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "\u0000")
            .csv(path))


# ----------------------------------------------------------------- jobs

def load_lines(parsed: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Publish split lines as the raw table ``name`` and return its rows.

    Lines are parsed and written once, well-formed ones in a folder of their
    own, which becomes the raw table. The load report ``<name>_load_report``
    tells per file the data lines, loaded rows and skipped malformed lines.
    """
    spark, path = parsed.sparkSession, new_folder(f"{base_dir.rstrip('/')}/{name}")
    parsed.write.partitionBy("well_formed").parquet(path)
    stored = spark.read.schema(parsed.schema).parquet(path)
    publish(stored.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("well_formed")).alias("loaded_rows"),
        F.count_if(~F.col("well_formed")).alias("malformed_lines")), f"{name}_load_report", base_dir)
    return name_table(spark, name, f"{path}/well_formed=true", parsed.drop("well_formed").schema)


def load_trip_lines(lines: DataFrame, target_dir: str) -> DataFrame:
    """Publish landed trip lines as the raw trip table with its load report."""
    return load_lines(split_trip_lines(lines), "raw_trips", target_dir)


def context_rows(lines: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Split data lines of weather or holiday files as rows of the raw table
    ``name``. Weather counts as ingested when its file landed (``landed_at``)."""
    _, columns = CONTEXT_FILES[name]
    parsed = split_lines(lines, columns, [*keep, "landed_at"]).withColumnRenamed("landed_at", "_ingested_at")
    return parsed if name == "raw_weather" else parsed.drop("_ingested_at")


def load_context_lines(lines: DataFrame, target_dir: str) -> DataFrame:
    """First set-up of the weather and holiday tables from their CSV files.

    ``lines``: ``file_name``, ``landed_at``, ``line_no`` and ``line``. Both raw
    tables are replaced; files outside the two folders are ignored. Returns one
    row per loaded line with its values as ``fields``.
    """
    loaded = []
    for name, (folder, columns) in CONTEXT_FILES.items():
        own = data_lines(lines.where(F.col("file_name").startswith(folder)))
        rows = load_lines(context_rows(own, name, ["line_no"]), name, target_dir)
        stamp = F.col("_ingested_at") if "_ingested_at" in rows.columns else F.lit(None)
        loaded.append(rows.select(F.lit(name).alias("raw_table"), "source_file", "line_no",
                                  F.array(*columns).alias("fields"), stamp.cast("timestamp_ntz").alias("_ingested_at")))
    return loaded[0].unionByName(loaded[1])


def load_trip_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse all landed trip files and write the raw trip table."""
    lines = read_growing_table(spark, source_dir, "landing_lines")
    return load_trip_lines(lines, new_work_dir(spark, "raw-trips"))


def load_context_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up raw weather and raw holidays from their landed CSV files."""
    return load_context_lines(read_table(spark, source_dir, "context_lines"), new_work_dir(spark, "context"))


def trip_span_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last start date over all raw trip rows."""
    return context.trip_span(read_growing_table(spark, source_dir, "raw_trips"))


def weather_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather request for the trip span."""
    return context.weather_requests(trip_span_job(spark, source_dir))


def holiday_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly holiday requests for the trip span."""
    return context.holiday_requests(trip_span_job(spark, source_dir))


def ingest_weather_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the raw weather table by the latest good stored response. The
    table stays as it was when no response is good."""
    payloads = read_table(spark, source_dir, "weather_payloads")
    if context.good_weather_payloads(payloads).isEmpty():
        raise context.FetchError("no good weather response: raw weather is left unchanged")
    return publish_run(context.latest_good_weather(payloads), "raw_weather")


def ingest_holiday_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the raw holiday table by the span's holidays in the stored
    responses. A year without a good one fails while the rows are computed,
    before the table's name moves to them."""
    span = trip_span_job(spark, source_dir)
    return publish_run(context.holidays_for_span(read_table(spark, source_dir, "holiday_payloads"), span), "raw_holidays")


def raw_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three raw tables."""
    return raw_row_counts({name: read_table(spark, source_dir, name)
                           for name in ("raw_trips", "raw_weather", "raw_holidays")})


def export_holidays_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export staged holidays as a CSV folder and read the file back."""
    holidays = stage_holidays(read_table(spark, source_dir, "raw_holidays"))
    return export_holidays_csv(holidays, f"{new_work_dir(spark, 'holidays-csv')}/holidays")

"""Weather and holiday context for the dates the trips cover.

The trip span (first and last start date over *raw* trips) decides which
dates are requested. Responses are stored as payload rows (request
metadata, status and body) before anything is parsed, so a lazily
re-evaluated plan never repeats a request and a failed fetch can never
empty a table. Parsing is JVM-side JSON handling (``from_json``,
``arrays_zip``, ``inline``).
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.functions import parse_local_time
from pedalwise.sources.schemas import WEATHER_READINGS

# Fixed city location and zone of the weather request.
CITY_LATITUDE = 41.88
CITY_LONGITUDE = -87.63
CITY_TIMEZONE = "America/Chicago"
WEATHER_TIMEOUT_S = 120
# Country and timeout of the public-holiday requests.
HOLIDAY_COUNTRY = "US"
HOLIDAY_TIMEOUT_S = 60
# How often a failed request is sent again, and the pause before each time.
RETRIES = 3
RETRY_PAUSE_S = 120

# What is recorded of every attempt at a request.
ATTEMPT_SCHEMA = T.StructType([
    T.StructField("attempt_no", T.IntegerType()), T.StructField("waited_s", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("fault", T.StringType()),
    T.StructField("succeeded", T.BooleanType())])

# Hourly arrays of a weather response, in row order.
WEATHER_ARRAYS = ("time",) + WEATHER_READINGS

_WEATHER_BODY = T.StructType([T.StructField("hourly", T.StructType(
    [T.StructField(a, T.ArrayType(T.StringType())) for a in WEATHER_ARRAYS]))])
_HOLIDAY_BODY = T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()), T.StructField("name", T.StringType())]))


# A JSON number after an opening bracket, comma or colon; quoting it before
# parsing keeps its text exactly as written.
_NUMBER = r"([\[,:]\s*)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,\]}])"


class FetchError(RuntimeError):
    """A context load that must not replace the stored table."""


# ------------------------------------------------------------------ span

def trip_span(raw_trips: DataFrame) -> DataFrame:
    """One row (start_date, end_date) over every parseable raw start.

    Rows that staging later drops still widen the span; end times never
    do. The job fails at execution when no start time parses.
    """
    ts = parse_local_time("started_at")
    agg = raw_trips.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    err = F.raise_error(F.lit("no parseable trip start time: the trip span is undefined"))
    return agg.select(
        F.coalesce(F.col("lo").cast("date"), err.cast("date")).alias("start_date"),
        F.coalesce(F.col("hi").cast("date"), err.cast("date")).alias("end_date"))


def weather_requests(span: DataFrame, latitude: float = CITY_LATITUDE,
                     longitude: float = CITY_LONGITUDE, timezone: str = CITY_TIMEZONE,
                     timeout_s: int = WEATHER_TIMEOUT_S) -> DataFrame:
    """The hourly-weather request covering exactly the span's dates."""
    return span.select(
        F.lit(latitude).cast("double").alias("latitude"),
        F.lit(longitude).cast("double").alias("longitude"),
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        F.lit(",".join(WEATHER_READINGS)).alias("variables"),
        F.lit(timezone).alias("timezone"),
        F.lit(timeout_s).cast("int").alias("timeout_s"))


def holiday_requests(span: DataFrame, country: str = HOLIDAY_COUNTRY,
                     timeout_s: int = HOLIDAY_TIMEOUT_S) -> DataFrame:
    """One request per calendar year the span touches, both ends included."""
    years = F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    return span.select(years.alias("year")).select(
        F.col("year").cast("int"), F.lit(country).alias("country"),
        F.lit(timeout_s).cast("int").alias("timeout_s"))


# ---------------------------------------------------------------- fetch

Transport = Callable[[str, float], tuple[int, str]]


def weather_url(base: str, req: pd.Series) -> str:
    """Archive-service URL of one weather request row."""
    return (f"{base}?latitude={req['latitude']}&longitude={req['longitude']}"
            f"&start_date={req['start_date']}&end_date={req['end_date']}"
            f"&hourly={req['variables']}&timezone={req['timezone']}")


def holiday_url(base: str, req: pd.Series) -> str:
    """Holiday-service URL of one yearly request row."""
    return f"{base.rstrip('/')}/{int(req['year'])}/{req['country']}"


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """HTTP GET with the standard library; returns (status, body)."""
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def is_weather_answer(status: int, body: str) -> bool:
    """Status 200 with a JSON object that has an object ``hourly``."""
    found = _json(body) if status == 200 else None
    return isinstance(found, dict) and isinstance(found.get("hourly"), dict)


def is_holiday_answer(status: int, body: str) -> bool:
    """Status 200 with a JSON array."""
    return status == 200 and isinstance(_json(body), list)


def _json(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def fetch_attempts(requests: DataFrame, url_of: Callable[[pd.Series], str],
                   transport: Transport = urllib_transport,
                   is_good: Callable[[int, str], bool] = lambda status, body: status < 400,
                   retries: int = RETRIES, pause_s: int = RETRY_PAUSE_S,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One row per attempt at a request: its columns plus ``attempt_no`` (from
    1), ``waited_s`` since the first attempt, ``requested_at``, ``status_code``
    and ``body`` (null without an answer), ``fault`` and ``succeeded``.

    Requests are sent from executors, each with its own ``timeout_s``. An answer
    that is not good, or none, is asked for again up to ``retries`` times, each
    time after a pause, so that a short outage of the service passes. ``sleep``
    does the waiting. Store the result before using it: a plan that runs again
    sends its requests again.
    """
    out_schema = T.StructType(list(requests.schema.fields) + ATTEMPT_SCHEMA.fields)

    def attempts(request: pd.Series) -> Iterator[tuple]:
        url = url_of(request)
        for number in range(retries + 1):
            if number:
                sleep(pause_s)
            at, code, body, fault = pd.Timestamp.now(), None, None, None
            try:
                code, body = transport(url, float(request["timeout_s"]))
            except OSError as e:
                fault = str(e)
            good = code is not None and is_good(code, body)
            if not good:
                fault = f"{fault or f'HTTP {code}'}: {url}"
            yield (*request, number + 1, number * pause_s, at, code, body, fault, good)
            if good:
                return

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, request in batch.iterrows():
                rows = pd.DataFrame(list(attempts(request)), columns=out_schema.names)
                yield rows.astype({"status_code": "Int32"})

    return requests.mapInPandas(run, out_schema)


def good_answers(attempts: DataFrame) -> DataFrame:
    """The successful attempt of every request. Fails, when it runs, if a
    request has none, so that nothing replaces a stored table with less."""
    request = [c for c in attempts.columns if c not in ATTEMPT_SCHEMA.names]
    last = attempts.groupBy(*request).agg(F.max_by(F.struct(*ATTEMPT_SCHEMA.names), "attempt_no").alias("a"))
    error = F.raise_error(F.concat(F.lit("no good answer after "), F.col("a.attempt_no") - 1, F.lit(" retries: "), F.col("a.fault")))
    status = F.when(F.col("a.succeeded"), F.col("a.status_code")).otherwise(error.cast("int"))
    return last.select(*request, "a.requested_at", status.alias("status_code"), "a.body")


# ------------------------------------------------------------- weather

def good_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with status 200 whose body is an object with 'hourly'."""
    as_text = F.regexp_replace("body", _NUMBER, '$1"$2"')
    parsed = payloads.withColumn("_json", F.from_json(as_text, _WEATHER_BODY))
    return parsed.filter((F.col("status_code") == 200) & F.col("_json.hourly").isNotNull())


def weather_rows(payload: DataFrame, ingested_at: str = "requested_at") -> DataFrame:
    """Raw weather rows of good payloads, one per hourly index.

    Rows run from index 0 below the shortest of the five arrays (longer
    arrays are cut, as a zip would). Values stay text; JSON null is NULL.
    """
    h = "_json.hourly."
    arrays = [F.col(h + a) for a in WEATHER_ARRAYS]
    n = F.least(*[F.coalesce(F.size(a), F.lit(0)) for a in arrays])
    n = F.greatest(n, F.lit(0))
    zipped = F.arrays_zip(*[F.slice(a, 1, n).alias(name) for a, name in zip(arrays, WEATHER_ARRAYS)])
    rows = payload.select(F.col(ingested_at).cast("timestamp_ntz").alias("_ingested_at"),
                          F.inline(F.coalesce(zipped, F.array().cast(zipped_type()))))
    return rows.select(F.col("time").alias("weather_time"), *WEATHER_READINGS, "_ingested_at")


def zipped_type() -> T.ArrayType:
    """Type of the zipped hourly arrays."""
    return T.ArrayType(T.StructType([T.StructField(a, T.StringType()) for a in WEATHER_ARRAYS]))


def latest_good_weather(payloads: DataFrame) -> DataFrame:
    """Raw weather table after replaying all payloads in request order:
    the rows of the latest good payload."""
    good = good_weather_payloads(payloads)
    latest = good.agg(F.max_by(F.struct("requested_at", "_json"), _request_order(good)).alias("p"))
    return weather_rows(latest.where("p is not null").select("p.*"))


def _request_order(payloads: DataFrame) -> Column:
    """Time of the request, ties by payload id where there is one."""
    return F.struct(*[c for c in ("requested_at", "payload_id") if c in payloads.columns])


# ------------------------------------------------------------ holidays

def good_holiday_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with status 200 whose body is a JSON array."""
    parsed = payloads.withColumn("_json", F.from_json("body", _HOLIDAY_BODY))
    # An object parses as a list of one; only a body that opens a list is one.
    return parsed.filter((F.col("status_code") == 200) & F.col("body").rlike(r"^\s*\[")
                         & F.col("_json").isNotNull())


def holidays_for_span(payloads: DataFrame, span: DataFrame,
                      country: str = HOLIDAY_COUNTRY) -> DataFrame:
    """Raw holiday rows for the span's years, inside the span.

    Per requested year the latest good payload for the country is used; a
    year without one fails the job (at execution, before any table is
    replaced). Dates are compared as ISO text with the span's ends, both
    kept. Repeated dates stay separate rows.
    """
    lo = F.date_format("start_date", "yyyy-MM-dd").alias("_lo")
    hi = F.date_format("end_date", "yyyy-MM-dd").alias("_hi")
    years = span.select(
        F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("year"), lo, hi)
    years = years.withColumn("year", F.col("year").cast("int"))
    good = good_holiday_payloads(payloads).filter(F.col("country") == country)
    chosen = (good.groupBy("year").agg(F.max_by(F.struct("requested_at", "_json"), _request_order(good)).alias("p"))
              .select("year", "p.*"))
    per_year = years.join(chosen.select("year", "_json", "requested_at"), "year", "left")
    err = F.raise_error(F.concat(F.lit("no good holiday payload for year "),
                                 F.col("year").cast("string")))
    checked = per_year.withColumn(
        "_json", F.when(F.col("requested_at").isNull(), err.cast(_HOLIDAY_BODY))
        .otherwise(F.col("_json")))
    items = checked.select("_lo", "_hi", F.inline("_json"))
    return items.filter(F.col("date").between(F.col("_lo"), F.col("_hi"))).select(
        F.col("date").alias("holiday_date"), F.col("name").alias("holiday_name"))

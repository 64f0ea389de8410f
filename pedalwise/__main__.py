"""Command line: run the refresh, or one report, against stored raw tables.

    python -m pedalwise load --files DIR --warehouse DIR --weather-service URL --holiday-service URL
    python -m pedalwise refresh --source DIR --warehouse DIR
    python -m pedalwise transform --source DIR --warehouse DIR
    python -m pedalwise report NAME --source DIR --output DIR
    python -m pedalwise list

``load`` starts from a folder of trip CSV files and fetches the rest.
``--source`` holds the raw tables as ``<table>.parquet``. ``--output`` and
``--warehouse`` receive Parquet folders. ``spark.checkpoint.dir`` must name a
folder shared by all executors (pass it with ``--conf`` to spark-submit).
"""

from __future__ import annotations

import argparse
import sys

from pedalwise.plans import (
    approx,
    incremental,
    marts,
    network,
    pipeline,
    raw_profiles,
    reports,
    staging,
    stations,
    weather_reports,
)
from pedalwise.session import build_session
from pedalwise.sources import loads
from pedalwise.sources.tables import read_table

_MODULES = (staging, marts, reports, stations, weather_reports, raw_profiles, approx, network,
            incremental, loads)


def report_jobs() -> dict:
    """Every ``<name>_job(spark, source_dir)`` of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pedalwise")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "transform"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--warehouse", required=True)
    p = sub.add_parser("load")
    for option in ("--files", "--warehouse", "--weather-service", "--holiday-service"):
        p.add_argument(option, required=True)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--source", required=True)
    p.add_argument("--output", required=True)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(report_jobs())))
        return 0
    spark = build_session()
    if args.command == "load":
        report = pipeline.files_to_marts(spark, args.files, args.warehouse, args.weather_service,
                                         args.holiday_service)
    elif args.command == "refresh":
        tables = [read_table(spark, args.source, t) for t in
                  ("landing_lines", "raw_trips", "weather_payloads", "holiday_payloads")]
        report = pipeline.nightly_refresh(*tables, args.warehouse)
    elif args.command == "transform":
        tables = [read_table(spark, args.source, t) for t in
                  ("raw_trips", "raw_weather", "raw_holidays")]
        report = pipeline.transform_and_test(*tables, args.warehouse)
    else:
        jobs = report_jobs()
        if args.name not in jobs:
            parser.error(f"unknown report {args.name!r}; see 'list'")
        jobs[args.name](spark, args.source).write.mode("overwrite").parquet(args.output)
        return 0
    report.show(truncate=False)
    return 0 if all(r.passed for r in report.collect()) else 1


if __name__ == "__main__":
    sys.exit(main())

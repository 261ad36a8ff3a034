"""Command line: run one job over a folder of tables.

    python -m cadence list
    python -m cadence run activity_reports.top_categories /data/tables [--out /data/out/q1] [--show 20]
        [--param lo=2025-03-10 --param hi=2025-05-18 --param k=10]

A job is ``<module>.<function>`` from ``cadence.plans``; it reads ``<tables>/<name>.parquet``.
With ``--out`` the result is written as Parquet, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import cadence.plans as plans_package

MODULES = [m.name for m in pkgutil.iter_modules(plans_package.__path__)]


def list_jobs() -> list[str]:
    jobs = []
    for name in MODULES:
        module = importlib.import_module(f"cadence.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not fname.startswith("_")
            if public and fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                jobs.append(f"{name}.{fname}")
    return sorted(jobs)


def parse_params(job, pairs: list[str]) -> dict:
    """``NAME=VALUE`` pairs as keyword arguments of ``job``; integers and 'none' are typed."""
    accepted = set(inspect.signature(job).parameters)
    params = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in accepted:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        if value.lower() == "none":
            params[name] = None
        elif value.lstrip("-").isdigit():
            params[name] = int(value)
        else:
            params[name] = value
    return params


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cadence")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="job parameter, e.g. lo=2025-03-10, hi=2025-05-18, k=10 (k=none: all)")
    build = sub.add_parser("warehouse", help="land days and the catalogue, and build the star schema")
    build.add_argument("raw_root")
    build.add_argument("catalog_export")
    build.add_argument("root")
    build.add_argument("--start", required=True, metavar="YYYY-MM-DD")
    build.add_argument("--days", type=int, required=True)
    again = sub.add_parser("reland", help="replace one day of a warehouse with a corrected file")
    again.add_argument("raw_root")
    again.add_argument("root")
    again.add_argument("day")
    again.add_argument("--start", required=True, metavar="YYYY-MM-DD")
    again.add_argument("--days", type=int, required=True)
    reports = sub.add_parser("reports", help="the four standard reports from a warehouse's star schema")
    reports.add_argument("root")
    reports.add_argument("out")
    reports.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(list_jobs()))
        return
    if args.command == "run" and args.job not in list_jobs():
        parser.error(f"unknown job {args.job}; see 'list'")
    from pyspark.sql import SparkSession

    from cadence.plans import warehouse

    spark = (
        SparkSession.builder.appName(f"cadence {args.command}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    if args.command == "warehouse":
        _, missing = warehouse.warehouse_run(spark, args.raw_root, args.catalog_export, args.root, args.start, args.days)
        for row in missing.orderBy("missing_day").toLocalIterator():
            print(f"no file for {row.missing_day}")
        return
    if args.command == "reland":
        warehouse.reland_day(spark, args.raw_root, args.root, args.day, args.start, args.days)
        return
    if args.command == "reports":
        warehouse.write_star_reports(spark, args.root, args.out, **parse_params(warehouse.write_star_reports, args.param))
        return
    module_name, function_name = args.job.split(".", 1)
    job = getattr(importlib.import_module(f"cadence.plans.{module_name}"), function_name)
    result = job(spark, args.tables_dir, **parse_params(job, args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: ``python -m encore <command> ...``.

Commands:

* ``refresh --root R --jsonpaths P [--database D]``: drop and recreate the
  warehouse tables, load ``R/log_data*`` and ``R/song_data*``, build the star
  schema and print the four answers. ``P`` is a ``{"jsonpaths": [...]}`` file.
* ``load --root R --jsonpaths P [--database D]``: append new raw files to
  staging and print loaded and refused counts.
* ``build [--database D]``: append the star tables built from staging.
* ``report NAME --data F [--out O]``: run a report over a folder holding
  ``listen_log.parquet`` and ``song_records.parquet``; print it, or write it
  as Parquet to ``O``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from encore.sources.loaders import jsonpaths_from_file
from encore.warehouse import Warehouse

REPORT_MODULES = ("answers", "listening", "users", "sessions", "catalog", "clients", "delivery", "estimates", "models")


def _report(name: str):
    for module in REPORT_MODULES:
        mod = importlib.import_module(f"encore.plans.{module}")
        fn = getattr(mod, f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore")
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("refresh", "load"):
        p = sub.add_parser(cmd)
        p.add_argument("--root", required=True)
        p.add_argument("--jsonpaths", required=True)
        p.add_argument("--database", default="music")
    b = sub.add_parser("build")
    b.add_argument("--database", default="music")
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--data", required=True)
    r.add_argument("--out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"encore-{args.command}").getOrCreate()
    if args.command == "report":
        df = _report(args.name)(spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return
    wh = Warehouse(spark, args.database)
    if args.command == "refresh":
        wh.full_refresh(args.root, jsonpaths_from_file(spark, args.jsonpaths)).show(truncate=False)
    elif args.command == "load":
        wh.create()
        wh.load_staging(args.root, jsonpaths_from_file(spark, args.jsonpaths)).show(truncate=False)
    elif args.command == "build":
        wh.build_star().show(truncate=False)


if __name__ == "__main__":
    main()

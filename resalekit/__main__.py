"""Command line: run one job of the pipeline on a Spark session.

Examples (with spark-submit or plain python):

    python -m resalekit full-refresh --tables s3a://bucket/landed --warehouse s3a://bucket/wh
    python -m resalekit build-marts --tables /data/tables --as-of 2026-12-15
    python -m resalekit quality-report --tables /data/tables --warehouse /data/wh

``full-refresh`` and ``quality-report`` exit with status 1 when a data check fails,
after writing every table and the report.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from resalekit.plans import geocoding, loading, pipeline, quality
from resalekit.plans.quality import DataQualityError


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="resalekit")
    parser.add_argument("job", choices=["full-refresh", "build-marts", "load-append", "load-backfill", "geocode", "quality-report"])
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--warehouse", default=None, help="folder for output tables (default: under the checkpoint folder)")
    parser.add_argument("--as-of", default=None, help="evaluation date for the trailing-window mart (default today)")
    parser.add_argument("--run-ts", default=None, help="run timestamp stamped on loads and lookups (default now)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"resalekit {args.job}").getOrCreate()
    try:
        if args.job == "full-refresh":
            out = pipeline.full_refresh(spark, args.tables, args.run_ts, args.as_of, args.warehouse, raise_on_failure=True)
        elif args.job == "build-marts":
            out = pipeline.build_marts(spark, args.tables, args.as_of, args.warehouse)
        elif args.job == "load-append":
            out = loading.load_raw_append(spark, args.tables, args.run_ts, args.warehouse)
        elif args.job == "load-backfill":
            out = loading.load_raw_backfill(spark, args.tables, args.run_ts, args.warehouse)
        elif args.job == "geocode":
            out = geocoding.geocode_streets(spark, args.tables, args.run_ts, args.warehouse)
        else:
            out = quality.quality_report(spark, args.tables, args.as_of, args.warehouse, raise_on_failure=True)
        out.show(50, truncate=False)
    except DataQualityError as err:
        logging.getLogger("resalekit").error("%s", err)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

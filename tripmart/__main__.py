"""Run a warehouse refresh from the command line.

    spark-submit --py-files tripmart.zip tripmart/__main__.py --landing <trip files> --zones <zone CSV> --out <warehouse>
    python -m tripmart --landing ... --zones ... --out ... [--months 2024-01 2024-02]

Exits with status 1 when a quality check fails; the summary and the top
pickup boroughs are printed otherwise.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from tripmart.plans.warehouse import run_pipeline


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__.splitlines()[0])
    parser.add_argument("--landing", required=True, help="folder holding the landed trip Parquet files")
    parser.add_argument("--zones", required=True, help="zone lookup CSV seed")
    parser.add_argument("--out", required=True, help="warehouse folder (shared by all executors)")
    parser.add_argument("--months", nargs="*", help="only files of these YYYY-MM months")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("tripmart-refresh").getOrCreate()
    result = run_pipeline(spark, args.landing, args.zones, args.out, args.months)
    if not result.passed:
        print("failing checks: " + ", ".join(result.failing_checks), file=sys.stderr)
        return 1
    result.summary.show(truncate=False)
    result.top_boroughs.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

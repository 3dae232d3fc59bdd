"""Run one named job from the command line, e.g. from a scheduler or spark-submit.

    python -m salesmart refresh_sales_mart /data/retail
    python -m salesmart kpi_summary /data/retail --out /shared/reports/kpi
    python -m salesmart refresh_mart_from_csv /data/exports --out /shared/mart

Without ``--out`` the first rows are printed; with it the result is written as Parquet
(overwriting that folder). ``refresh_mart_from_csv`` reads a folder of CSV exports, keeps its
tables in the folder that ``--out`` must name, and prints its checks. Spark settings (master,
memory, UI, ``spark.checkpoint.dir``) come from spark-submit or the deployment's
spark-defaults.

The exit status is 1 if the result reports a failed check, so a scheduler notices.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import pipeline, queries

FROM_CSV = "refresh_mart_from_csv"


def available_jobs() -> dict:
    """Every public function of ``(spark, data_dir)`` in ``plans.queries``."""
    jobs = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            jobs[name] = fn
    return jobs


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run one salesmart job.")
    parser.add_argument("job", choices=sorted([*available_jobs(), FROM_CSV]))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs, or the CSV exports")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    if args.job == FROM_CSV and not args.out:
        parser.error(f"{FROM_CSV} needs --out")
    return args


def failed_checks(result: DataFrame) -> bool:
    """Whether ``result`` is a report of checks with one that did not pass."""
    return dict(result.dtypes).get("passed") == "boolean" and not result.where("not passed").isEmpty()


def main(argv=None) -> int:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    if args.job == FROM_CSV:
        result = pipeline.refresh_mart_from_csv(spark, args.data_dir, args.out).checks
        result.show(truncate=False)
        return int(failed_checks(result))
    result = available_jobs()[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        result = spark.read.schema(result.schema).parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return int(failed_checks(result))


if __name__ == "__main__":
    sys.exit(main())

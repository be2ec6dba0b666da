"""Run one job from the command line and write its result.

    python -m hotgrid serving.backfill_counts /data/tables /data/out/counts
    spark-submit --py-files hotgrid.zip hotgrid/__main__.py hotspots.message_markers s3a://bucket/landing s3a://bucket/out/markers

JOB is ``<module>.<function>`` from :mod:`hotgrid.plans`; FOLDER holds the
``<table>.parquet`` tables; the result is written to OUT, which must not exist yet.
Spark settings come from ``spark-submit`` or the session defaults; job state
goes under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hotgrid", description="Run a hotgrid job and write its result.")
    parser.add_argument("job", help="<module>.<function> in hotgrid.plans, e.g. hotspots.message_markers")
    parser.add_argument("folder", help="folder of <table>.parquet tables")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"hotgrid.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"hotgrid {args.job}").getOrCreate()
    job(spark, args.folder).write.format(args.format).save(args.out)


if __name__ == "__main__":
    main()

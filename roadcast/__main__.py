"""Run one job from the command line and write its result.

    python -m roadcast <module>.<job> <tables_dir> <output_path> [--format parquet] [--param name=value ...]

``<module>.<job>`` names a job in ``roadcast.plans``, for example
``traffic.bucket_congestion`` or ``training.train_speed_models``. Parameters are
passed to the job as text (times as ``yyyy-MM-dd HH:mm``). The session comes from
``spark-submit``; jobs that write intermediate tables need ``spark.checkpoint.dir``
on shared storage.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.job in roadcast.plans, e.g. traffic.bucket_congestion")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("output_path", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    args = parser.parse_args(argv)

    module_name, _, job_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"roadcast.plans.{module_name}"), job_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (
        SparkSession.builder.appName(f"roadcast-{job_name}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    job(spark, args.tables_dir, **params).write.mode("overwrite").format(args.format).save(args.output_path)


if __name__ == "__main__":
    main()

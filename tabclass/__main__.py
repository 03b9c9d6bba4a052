"""Run one job from the command line and store its result.

    python -m tabclass preparation.prepare_players /data/players /out/prepared
    spark-submit --py-files tabclass.zip tabclass/__main__.py knn.knn_holdout_report /data/players /out/report

The job is ``<plans module>.<function>``; it reads the tables of the data
folder and its result is written as Parquet to the output folder, which
must not exist yet.  Spark settings (master, checkpoint directory, shuffle
partitions) come from the usual spark-submit options.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tabclass.sources.workspace import release


def resolve(name: str):
    """The plan function ``module.function`` of ``tabclass.plans``."""
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    module = importlib.import_module(f"tabclass.plans.{module_name}")
    job = getattr(module, function_name, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function_name!r} in tabclass.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabclass", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. knn.knn_holdout_report")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tabclass {args.job}").getOrCreate()
    job(spark, args.data_dir).write.parquet(args.output)
    release(spark)


if __name__ == "__main__":
    main()

"""Run one table job and write its result.

    python -m rulefold traffic.traffic_decision_job --root /data/tables --out /data/out/decisions

On a cluster, ship the package with ``--py-files`` and submit this file:

    spark-submit --py-files rulefold.zip --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \
        rulefold/__main__.py traffic.traffic_decision_job --root /data/tables --out /data/out/decisions

The job is named as ``<module>.<function>`` from ``rulefold.plans`` and must take
``(spark, root)``; its result is written to ``--out`` in the chosen format and save mode.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

FORMATS = ("parquet", "csv", "json", "orc")


def resolve(job: str):
    """The ``(spark, root)`` function named ``<module>.<function>`` in ``rulefold.plans``."""
    module_name, _, func_name = job.partition(".")
    if not func_name:
        raise ValueError(f"name the job as <module>.<function>, not {job!r}")
    module = importlib.import_module(f"rulefold.plans.{module_name}")
    fn = getattr(module, func_name, None)
    if fn is None or not callable(fn) or func_name.startswith("_"):
        raise ValueError(f"rulefold.plans.{module_name} has no job {func_name!r}")
    params = list(inspect.signature(fn).parameters)
    if params[:2] != ["spark", "root"]:
        raise ValueError(f"{job} does not take (spark, root)")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rulefold", description="Run one table job and write its result.")
    parser.add_argument("job", help="<module>.<function> in rulefold.plans, e.g. traffic.traffic_decision_job")
    parser.add_argument("--root", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--mode", default="error", choices=("error", "overwrite", "append", "ignore"))
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"rulefold {args.job}").getOrCreate()
    writer = fn(spark, args.root).write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

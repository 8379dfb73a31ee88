"""Run one job over a folder of tables and store its result.

    spark-submit --py-files tessera.zip tessera/__main__.py events.daily_metrics /data/tables /data/out/daily
    python -m tessera retail.top_categories /data/tables /data/out/top_categories --format csv

The job is named ``<module>.<function>`` from ``tessera.plans`` (for
example ``events.daily_metrics`` or ``replication.relay_outbox``). The
session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
passed to ``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ("archival", "events", "inventory", "landing", "pages", "quotes", "replication", "retail")


def find_job(name: str):
    module_name, _, function = name.partition(".")
    if module_name not in PLAN_MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module in {', '.join(PLAN_MODULES)}")
    module = importlib.import_module(f"tessera.plans.{module_name}")
    job = getattr(module, function, None)
    if not callable(job) or getattr(job, "__module__", None) != module.__name__ or not _takes_spark_and_root(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


def _takes_spark_and_root(job) -> bool:
    """Jobs take ``(spark, root)``; any further parameters have defaults."""
    params = list(inspect.signature(job).parameters.values())
    return (
        len(params) >= 2
        and [p.name for p in params[:2]] == ["spark", "root"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. events.daily_metrics")
    parser.add_argument("tables", help="folder holding <name>.parquet for each input table")
    parser.add_argument("output", help="folder to write the result to (must not exist unless --overwrite)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    writer = job(spark, args.tables).write.mode("overwrite" if args.overwrite else "errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()

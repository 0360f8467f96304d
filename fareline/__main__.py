"""Run one job over a folder of landed tables and write its result as parquet.

    spark-submit --py-files fareline.zip -m fareline fare_predictions /data/landed /data/out/fares
    python -m fareline fare_predictions /data/landed /data/out/fares

The job is looked up by name among the batch jobs (``fareline.plans``) and the streaming
jobs (``fareline.streaming``); every job takes the session and the tables folder.
"""

from __future__ import annotations

import argparse
import importlib

from fareline.session import build_session

JOB_MODULES = (
    "fareline.plans.enrichment",
    "fareline.plans.changelog",
    "fareline.plans.records",
    "fareline.plans.weather",
    "fareline.plans.lifecycle",
    "fareline.plans.training",
    "fareline.plans.reports",
    "fareline.plans.audits",
    "fareline.plans.release",
    "fareline.streaming.jobs",
    "fareline.streaming.replay",
)


def find_job(name: str):
    for module_name in JOB_MODULES:
        job = getattr(importlib.import_module(module_name), name, None)
        if callable(job) and getattr(job, "__module__", None) == module_name and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fareline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. fare_predictions")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where the result is written as parquet")
    parser.add_argument(
        "--mode",
        default="errorifexists",
        choices=["errorifexists", "append", "ignore"],
        help="what to do when the output exists; existing files are never replaced",
    )
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(f"fareline-{args.job}")
    job(spark, args.tables_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()

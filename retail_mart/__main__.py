"""Run one job from the command line.

    python -m retail_mart daily_sales_by_store /data/feeds --output /data/out/daily_sales
    python -m retail_mart run_all_loads /data/feeds --show 20
    python -m retail_mart --list

With `--master` the job runs on a session built here; otherwise (as under
spark-submit) the active session settings are used. `--output` writes the
result as Parquet to a new folder (an existing folder is never replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from retail_mart import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retail_mart", description="Run one retail_mart job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="feed folder holding the raw feed tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master for a session built here, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.folder or args.job not in job_names():
        parser.error("give a job from --list and a feed folder")

    from pyspark.sql import SparkSession

    from retail_mart.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())

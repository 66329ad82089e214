"""Run one report or job from the command line.

    python -m stationflow JOB TABLES [--set NAME=VALUE ...] [--output PATH] [--show N]
    python -m stationflow daily_run /data/tables --set day=2025-06-13 --set root=/data/warehouse
    spark-submit --py-files stationflow.zip stationflow/__main__.py weather_daily /data/tables --output /data/out

``JOB`` is a function of ``stationflow.jobs``; ``TABLES`` the folder holding the
input tables.  ``--set`` gives one of the function's parameters: a date as
YYYY-MM-DD, or for jobs that write the ``root`` folder of their tables.  With ``--output`` the result is written there as Parquet
(replacing what was there); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

import stationflow.jobs as jobs


def available() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def parameters(job: str, given: list[str]) -> dict:
    """``NAME=VALUE`` texts as arguments of ``job``, in the type of each parameter's default."""
    known = inspect.signature(getattr(jobs, job)).parameters
    out = {}
    for name, _, text in (g.partition("=") for g in given):
        if name not in list(known)[2:]:
            raise SystemExit(f"{job} has no parameter {name!r}; it takes {list(known)[2:]}")
        kind = type(known[name].default)
        if kind is dt.datetime:
            value = dt.datetime.fromisoformat(text)
            out[name] = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        else:
            out[name] = {dt.date: dt.date.fromisoformat, int: int}.get(kind, str)(text)
    return out


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="stationflow", description="Run a stationflow report or job.")
    parser.add_argument("job", choices=available())
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    chosen = parameters(args.job, args.set)
    if spark is None:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"stationflow-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **chosen)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

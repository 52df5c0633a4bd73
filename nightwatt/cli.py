"""Command line: run one job over a source folder.

    spark-submit nightwatt/__main__.py monthly_refresh --source /data/extracts --month 3
    python -m nightwatt rental_mart --source /data/extracts --month 3 --show 20
    python -m nightwatt kwh_by_rate_month --source /data/extracts --out /data/reports/kwh_by_rate

Without ``--out`` the job's rows are counted (or shown with ``--show``); with it they
are written as Parquet to a new folder. ``--month`` is passed to jobs that take one;
absent, the scheduled run uses the month of its UTC start.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from nightwatt.plans import deletions, incremental_mart, jobs, runs
from nightwatt.session import build_session
from nightwatt.streaming import rate_stream


def available() -> dict:
    """Job name -> function taking (spark, source_dir, ...)."""
    found = {}
    for module in (jobs, runs, deletions, incremental_mart, rate_stream):
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")):
                sig = inspect.signature(fn)
                params = list(sig.parameters)
                if params[:2] == ["spark", "source_dir"] and str(sig.return_annotation) == "DataFrame":
                    found.setdefault(name, fn)
    return found


def job_options(fn, month: str | None, year: int | None) -> dict:
    """The month and year to pass to ``fn``. Reports without a month are for the month of the
    run; jobs over past periods, whose month is a number, keep their own default."""
    wanted = inspect.signature(fn).parameters
    options = {}
    if "month" in wanted:
        if wanted["month"].annotation != "int":
            options["month"] = month
        elif month is not None:
            options["month"] = int(month)
    if "year" in wanted and year is not None:
        options["year"] = year
    return options


def main(argv: list[str] | None = None) -> int:
    registry = available()
    parser = argparse.ArgumentParser(prog="nightwatt", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--source", required=True, help="folder holding the six inputs")
    parser.add_argument("--month", help="report month 1 to 12")
    parser.add_argument("--year", type=int, help="year, for jobs over a past period")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master (default: as submitted)")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session_submitted()
    fn = registry[args.job]
    kwargs = job_options(fn, args.month, args.year)
    df = fn(spark, args.source, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        df.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {df.count()} rows")
    return 0


def build_session_submitted():
    """The session of a ``spark-submit`` launch, with the library's defaults added."""
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName("nightwatt").getOrCreate()
    for key, value in (("spark.sql.adaptive.enabled", "true"),
                       ("spark.sql.adaptive.skewJoin.enabled", "true"),
                       ("spark.sql.session.timeZone", "UTC")):
        spark.conf.set(key, value)
    return spark


if __name__ == "__main__":
    sys.exit(main())

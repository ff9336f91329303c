"""Run one job from the command line.

    python -m ordermart mart_monthly_revenue /data/extracts --show 20
    spark-submit --py-files ordermart.zip ordermart/__main__.py headline_metrics /data/extracts --out /data/headline

The job is any function of ``ordermart.jobs`` taking ``(spark, source_dir)``.
With ``--out`` the result is written as Parquet (replacing the folder);
otherwise its first rows are printed.  ``--set`` passes further arguments of the
job, such as the number of categories to serve:

    python -m ordermart top_categories /data/extracts --set n=5
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ordermart import jobs


def job_names() -> list[str]:
    """Names of the job functions that take (spark, source_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def _value(text: str) -> int | float | str:
    """A number where the text is one, else the text."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the job, then write or print its result."""
    parser = argparse.ArgumentParser(prog="ordermart", description="Run an ordermart job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding raw_<name>.parquet extracts")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a further argument of the job")
    args = parser.parse_args(argv)
    options = {name: _value(value) for name, value in (pair.split("=", 1) for pair in args.set)}
    spark = SparkSession.builder.appName(f"ordermart-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

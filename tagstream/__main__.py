"""Run one job and write its result as Parquet.

Usage::

    python -m tagstream plans.trending.trending_hashtags <tables folder> <output folder>

The job is named by its module path under ``tagstream`` and function.  The
output folder must not exist yet.  Spark settings come from
``spark-submit`` or the environment; the library's recommended ones are
applied on top of them.
"""

from __future__ import annotations

import argparse
import importlib

from tagstream.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m tagstream", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module path and function, e.g. plans.trending.trending_hashtags")
    parser.add_argument("tables", help="folder holding the landed Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    module_name, _, function = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tagstream.{module_name}"), function)
    spark = build_session(f"tagstream {function}")
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()

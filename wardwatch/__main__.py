"""Run one job from the command line.

    python -m wardwatch JOB DATA_DIR [--output PATH] [--show N]
    spark-submit --py-files wardwatch.zip wardwatch/__main__.py JOB DATA_DIR --output PATH

JOB is a job function name from ``wardwatch.plans`` or
``wardwatch.streaming`` (for example ``occupancy_report`` or
``sensor_merge_stream``).  With ``--output`` the result is written as
Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from wardwatch.plans import documents, feeds, occupancy, readings, report
from wardwatch.session import build_session
from wardwatch.streaming import ingest, merge, status

MODULES = (feeds, readings, documents, occupancy, report, merge, ingest, status)


def find_job(name: str):
    """The job function called ``name``: public, taking (spark, data_dir)."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardwatch", description="Run one wardwatch job over a data folder.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--state", help="folder of a streaming job's checkpoint and output; a later run resumes from it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = build_session(f"wardwatch-{args.job}")
    result = find_job(args.job)(spark, args.data_dir, **({"state": args.state} if args.state else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

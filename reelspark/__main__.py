"""Run one job from the command line.

    python -m reelspark statistics:statistics_job /data/tables [--output /shared/out] [--show 20]

The job is named as ``<plans module>:<function>``; its result is written as Parquet to ``--output`` (when the
job writes tables of its own they go under the same folder) or, without it, a few rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from reelspark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>:<function>, for example statistics:statistics_job")
    parser.add_argument("tables", help="folder holding one Parquet dataset per input table")
    parser.add_argument("--output", help="folder for the result (and the job's own tables)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(f"reelspark.plans.{module}"), name)
    spark = build_session()
    kwargs = {}
    if args.output and "output_dir" in inspect.signature(job).parameters:
        kwargs["output_dir"] = f"{args.output.rstrip('/')}/tables"
    result = job(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(f"{args.output.rstrip('/')}/result")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

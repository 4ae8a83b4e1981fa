"""Run one job from the command line.

    python -m stargaze <job> <tables_dir> [--output PATH] [--show N] [--warehouse PATH]

Without --output the first N rows are printed; with it the result is written
as Parquet to PATH, which must not exist yet. Loads go on with the histories in
--warehouse, or start a new one there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stargaze import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv=None) -> None:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m stargaze", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--warehouse")
    args = parser.parse_args(argv)
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    if options and "warehouse" not in inspect.signature(runnable[args.job]).parameters:
        parser.error(f"{args.job} takes no --warehouse")
    spark = (SparkSession.builder.appName(f"stargaze-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = runnable[args.job](spark, args.tables_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

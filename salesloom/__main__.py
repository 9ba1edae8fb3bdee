"""Command line: run one job over a data folder and show or save its result.

    python -m salesloom sales_by_category /data/tables --years 2023 --show 20
    python -m salesloom prepare_star_tables /data/tables --out /data/out/fact
    python -m salesloom --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesloom.plans import customers, dashboard, deliveries, lines, training, warehouse

MODULES = [dashboard, customers, lines, warehouse, deliveries, training]


def jobs() -> dict:
    """Public job functions that take (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--years", type=int, nargs="*", default=())
    parser.add_argument("--categories", nargs="*", default=())
    parser.add_argument("--regions", nargs="*", default=())
    parser.add_argument("--model-root", help="folder of saved models, to score with the latest")
    parser.add_argument("--root", help="folder that holds a warehouse's deliveries")
    parser.add_argument("--csv-folder", help="folder of headed CSV files to deliver")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    from salesloom.session import local_session
    from pyspark.sql import SparkSession
    spark = local_session(master=args.master) if args.master else SparkSession.builder.getOrCreate()
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in vars(args).items() if k in accepted and k not in ("job", "data_dir") and v}
    result = fn(spark, args.data_dir, **kwargs)
    if isinstance(result, dict):
        for name, df in result.items():
            print(f"== {name}")
            df.show(args.show, truncate=False)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

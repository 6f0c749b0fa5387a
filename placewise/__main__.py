"""Run one job from the command line.

    python -m placewise <job> <data_dir> [--out PATH] [--show N] [--master URL]
                        [--checkpoint-dir PATH]

``<job>`` is any job function of ``placewise.plans`` (for example
traffic_by_region or strategy_scorecard).  With ``--out`` the result is
written as Parquet to a path that must not exist yet; otherwise the first
rows are printed.
"""

import argparse
import importlib
import inspect

from placewise.session import build_session

MODULES = ["reports", "features", "experiment", "models", "planning", "jobs", "loads", "streams", "summaries", "forecasting"]


def is_job(fn) -> bool:
    """A job is a public function taking exactly (spark, data_dir)."""
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    return list(inspect.signature(fn).parameters) == ["spark", "data_dir"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"placewise.plans.{module}")
        fn = getattr(mod, name, None)
        if fn is not None and is_job(fn):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="placewise")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    df = job(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: list the jobs, or run one over a folder of platform tables.

    python -m engagekit list
    python -m engagekit run course_scores /data/platform --show 20
    python -m engagekit run word_count /data/platform --out /data/out/word_count_result

``run`` builds a session with the recommended settings (``--master`` and
``--partitions`` choose where and how wide), runs the job, and either shows the
first rows or writes the whole result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from engagekit.plans import (changes, courses, forecasts, houses, models, ratings, segments, snapshots, storage, subscribers,
                             trials, words)

PLAN_MODULES = (courses, words, trials, houses, subscribers, snapshots, changes, storage, models, forecasts, ratings, segments)


def jobs() -> dict[str, Callable]:
    """Every public plan function taking ``(spark, base)`` and returning a DataFrame."""
    found: dict[str, Callable] = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "base"] and \
                    signature.return_annotation in ("DataFrame", "DataFrame | None"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="engagekit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base", help="folder holding <table>.parquet files")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--partitions", type=int, default=8, help="shuffle partitions")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from engagekit.session import build_session
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    result = registry[args.job](spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

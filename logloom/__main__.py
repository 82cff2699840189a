"""Run one job over a folder of tables and write its result.

    python -m logloom word_count /data/tables --out /data/results/word_count
    python -m logloom --list

The result is written as Parquet to ``--out`` (or shown when no output is given).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logloom.plans import (log_queries, offset_queries, produce_queries, stream_queries, survey_queries,
                           text_queries, user_queries)

PLAN_MODULES = [text_queries, log_queries, offset_queries, produce_queries, user_queries,
                survey_queries, stream_queries]


def jobs() -> dict:
    """Every public job of the plan modules: functions taking ``(spark, base_dir)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            names = list(params)
            required_extra = [n for n in names[2:] if params[n].default is inspect.Parameter.empty]
            if names[:2] == ["spark", "base_dir"] and not required_extra and name != "token_total":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logloom", description="Run a logloom job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in registry or not args.base_dir:
        parser.error(f"unknown job or missing base_dir: {args.job}")
    from logloom.session import build_session

    spark = build_session(f"logloom-{args.job}", master=args.master)
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

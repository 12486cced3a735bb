"""Run one job from the command line.

    python -m thorax <job> <tables_dir> [--out FOLDER] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``python -m thorax --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from thorax.plans import curation, evaluation, history, image_models, images, io, models, pipelines, streams

MODULES = (curation, evaluation, history, io, images, models, image_models, pipelines, streams)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m thorax", description="Run one thorax job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            doc = " ".join((fn.__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in table or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder (see --list)")
    from thorax.session import build_session
    spark = build_session(args.master)
    result = table[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

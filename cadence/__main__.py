"""Run one job and store its result.

    spark-submit --py-files cadence.zip -m cadence JOB BASE_DIR OUTPUT [--format parquet]
    python -m cadence track_fact /data/catalog /warehouse/exports/track_fact

``BASE_DIR`` holds the inputs as ``<table>.parquet``; the result replaces
whatever is at ``OUTPUT``. ``python -m cadence --list`` prints the jobs.
``--set NAME=VALUE`` passes a job one of its own arguments, such as the folder
where it keeps state between runs or the time of a crawl:

    python -m cadence incremental_track_fact /data/catalog /exports/fact --set state_root=/warehouse/runs
    python -m cadence extract_tracks /data/crawl /exports/tracks --set crawled_at=2025-06-23T08:00:00
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cadence import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadence", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job")
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in known or not (args.base_dir and args.output):
        parser.error("give a known JOB, BASE_DIR and OUTPUT (see --list)")
    given = dict(pair.split("=", 1) for pair in args.set if "=" in pair)
    takes = list(inspect.signature(known[args.job]).parameters)[2:]
    if len(given) < len(args.set) or not set(given) <= set(takes):
        parser.error(f"{args.job} takes --set NAME=VALUE for {', '.join(takes) or 'nothing'}")
    given = {name: {"true": True, "false": False}.get(value.lower(), value) for name, value in given.items()}
    from cadence.session import build_session
    spark = build_session(app_name=f"cadence-{args.job}")
    result = known[args.job](spark, args.base_dir, **given)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

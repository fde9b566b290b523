"""Command-line runner: ``python -m canvass <job> <data_dir> [--out PATH]``.

Runs one job over a folder of ``<table>.parquet`` datasets and either shows
the first rows or writes the whole result as Parquet to ``--out``. ``python
-m canvass --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from canvass.plans import (attribution, audience, fundraising, history, identity, mailings, merge,
                           propensity, reports, segments, summary, tables)
from canvass.session import build_session
from canvass.streaming import feeds

MODULES = (audience, mailings, fundraising, attribution, segments, summary, reports, tables, history, merge,
           identity, propensity, feeds)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="canvass", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

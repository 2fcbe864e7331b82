"""Run one job from the command line.

    python -m countyflow JOB DATA_DIR [--out PATH] [--format parquet] [--master local[*]]

Without ``--out`` the job's row count is printed; with it the result is written (the
target must not exist). ``python -m countyflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from .plans import (
    county_models,
    county_quality,
    county_reports,
    county_sync,
    enrichment,
    final_changes,
    landing,
    messages,
    page_edits,
    page_headers,
    past_tables,
    reference_tables,
    refresh,
    synthetic,
)
from .session import build_session
from .streaming import gaps
from .streaming import jobs as streams

MODULES = (
    enrichment, refresh, county_reports, county_quality, county_models, county_sync, landing, messages,
    reference_tables, synthetic, streams, past_tables, page_headers, page_edits, final_changes, gaps,
)
NAMES = {"scan_payloads_job": "scan_payloads"}


def jobs() -> dict:
    """Every public job function (spark, data_dir) of the plan and stream modules."""
    found = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[NAMES.get(name, name)] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m countyflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; use --list")
    spark = build_session(args.master)
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.format(args.format).mode("errorifexists").save(args.out)
        print(f"wrote {args.out}")
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m salesmart JOB EXPORTS_FOLDER [--output PATH] [--format parquet|csv|json]
                        [--show N] [--master URL] [--input-bytes N]

Without ``--output`` the first rows are printed.  ``--output`` must name a
folder that does not exist yet; the result is written there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart import jobs
from salesmart.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m salesmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("folder", help="folder holding the exports as <table>.parquet")
    parser.add_argument("--output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--input-bytes", type=int, default=None,
                        help="size of the exports, to size shuffles and scans")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"salesmart-{args.job}", input_bytes=args.input_bytes)
    result = catalog[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            from salesmart.sources.csv import write_csv
            write_csv(result, args.output)
        else:
            getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

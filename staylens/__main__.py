"""Command line: run the whole analysis, or one report, on a folder of tables.

    python -m staylens suite /data/lodging            # write every report; print the index
    python -m staylens report country_search_share /data/lodging [--rows 50]
"""

from __future__ import annotations

import argparse

from staylens import jobs
from staylens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staylens", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    suite = commands.add_parser("suite", help="run every report and write them")
    suite.add_argument("folder")
    report = commands.add_parser("report", help="show one report")
    report.add_argument("name")
    report.add_argument("folder")
    report.add_argument("--rows", type=int, default=50)
    parser.add_argument("--master", default=None, help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)

    if args.command == "suite":
        spark = build_session(master=args.master)
        jobs.search_report_suite(spark, args.folder).show(100, truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_") or not callable(job):
            parser.error(f"no report named {args.name}")
        spark = build_session(master=args.master)
        job(spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

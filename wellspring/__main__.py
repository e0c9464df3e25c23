"""Command line: import delimited files, then run the whole job or one named job over the folder.

    python -m wellspring import FOLDER --samples CSV --zips TSV --survey TSV --registry CSV [--encoding NAME] [--multi-line]
    python -m wellspring run INPUT OUTPUT [--format csv|parquet]
    python -m wellspring show NAME INPUT [--rows N]
"""

from __future__ import annotations

import argparse

from wellspring.plans import jobs
from wellspring.session import build_session
from wellspring.sources import delimited

TABLES = ("samples", "zips", "survey", "registry")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wellspring")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("import", help="convert the programme's delimited files into a folder of input tables")
    load.add_argument("folder")
    for name in TABLES:
        load.add_argument(f"--{name}", required=True)
    load.add_argument("--encoding", default="UTF-8")
    load.add_argument("--multi-line", action="store_true", help="quoted text may hold line breaks")
    run = sub.add_parser("run", help="write the system table, area table and profile")
    run.add_argument("input")
    run.add_argument("output")
    run.add_argument("--format", default="csv", choices=["csv", "parquet"], help="of the area table")
    show = sub.add_parser("show", help="print the first rows of one job's result")
    show.add_argument("name")
    show.add_argument("input")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "import":
        files = {name: getattr(args, name) for name in TABLES}
        delimited.import_files(spark, files, args.folder, args.encoding, args.multi_line)
    elif args.command == "run":
        area = jobs.run_area_pipeline(spark, args.input, args.output, fmt=args.format)
        print(f"area table: {area.count()} rows in {args.output}/area_table")
    else:
        getattr(jobs, f"{args.name}_job")(spark, args.input).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

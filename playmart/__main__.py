"""Command line: run the warehouse jobs in the usual order.

    python -m playmart reset   --warehouse DIR
    python -m playmart etl     --warehouse DIR --source DIR [--on-error continue]
    python -m playmart files   --warehouse DIR --log-files DIR --song-files DIR --jsonpaths FILE
    python -m playmart summary --warehouse DIR
    python -m playmart preview --warehouse DIR
    python -m playmart answers --warehouse DIR
    python -m playmart query NAME --source DIR [--show N]

``reset`` drops and creates the seven tables, ``etl`` loads the raw log
and catalog lines of the source folder into staging and appends the star
tables, ``files`` does so from JSON files in any depth below two folders,
``summary`` counts every stored table, ``preview`` shows some of its rows,
``answers`` asks the stored star tables the three main questions, and ``query`` runs one report of
:mod:`playmart.entrypoints` over a source folder.
"""

from __future__ import annotations

import argparse
import sys

from playmart import entrypoints as ep
from playmart.operators.warehouse import Warehouse
from playmart.plans import etl, reports
from playmart.session import build_session
from playmart.sources import tables as src


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playmart")
    parser.add_argument("command", choices=["reset", "etl", "files", "summary", "preview", "answers", "query"])
    parser.add_argument("name", nargs="?", help="report name for 'query'")
    parser.add_argument("--warehouse", help="folder of the stored warehouse")
    parser.add_argument("--database", default="playmart", help="catalog database of the warehouse")
    parser.add_argument("--source", help="folder of source tables")
    parser.add_argument("--log-files", help="folder of JSON log files")
    parser.add_argument("--song-files", help="folder of JSON catalog files")
    parser.add_argument("--jsonpaths", help="JSON file that maps log records to columns")
    parser.add_argument("--on-error", default="raise", choices=["raise", "continue"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "query":
        if not args.name or not hasattr(ep, args.name):
            parser.error("query needs the name of a report")
        getattr(ep, args.name)(spark, args.source).show(args.show, truncate=False)
        return 0
    if not args.warehouse:
        parser.error(f"{args.command} needs --warehouse")
    wh = Warehouse(spark, args.warehouse, database=args.database)
    if args.command == "reset":
        etl.reset_warehouse(wh).show(truncate=False)
    elif args.command == "etl":
        if not args.source:
            parser.error("etl needs --source")
        report = etl.run_etl(
            wh,
            src.log_lines(spark, args.source),
            src.jsonpaths(spark, args.source),
            src.song_lines(spark, args.source),
            on_error=args.on_error,
        )
        report.show(truncate=False)
    elif args.command == "files":
        if not (args.log_files and args.song_files and args.jsonpaths):
            parser.error("files needs --log-files, --song-files and --jsonpaths")
        etl.load_json_files(wh, args.log_files, args.song_files, src.jsonpaths_file(spark, args.jsonpaths)).show(truncate=False)
    elif args.command == "preview":
        etl.preview_tables(wh).show(args.show, truncate=False)
    elif args.command == "answers":
        reports.business_answers(*[wh.table(name) for name in ("songplay", "songs", "artists", "users")]).show(args.show, truncate=False)
    else:
        etl.warehouse_summary(wh).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

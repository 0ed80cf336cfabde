"""Command-line entry: ``python -m cabworks <command> --tables DIR --lake DIR ...``.

Commands: ``ingest`` (load new landed files into bronze; ``--force`` reloads
all), ``clean`` (clean periods into silver from the landed files), ``build``
(full model build and checks), ``refresh`` (one period end to end),
``update`` (every period whose file is new or newer than bronze) and ``indicators`` (print the stored indicators).
"""

from __future__ import annotations

import argparse
import json

from cabworks.plans import loading
from cabworks.plans.context import Deployment
from cabworks.plans.lake import Lake
from cabworks.session import build_session
from cabworks.sources.landing import Landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cabworks")
    parser.add_argument("command", choices=["ingest", "clean", "build", "refresh", "update", "indicators"])
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--landing", help="folder of delivered monthly files, instead of the trip tables")
    parser.add_argument("--lake", required=True, help="root folder of the layer tables")
    parser.add_argument("--period", action="append", help="period 'YYYY-MM' (repeatable)")
    parser.add_argument("--force", action="store_true", help="reload files bronze already holds")
    parser.add_argument("--master", default=None)
    parser.add_argument("--fail-on-check", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    deployment = Deployment(spark, args.tables, Landing.from_folder(spark, args.landing) if args.landing else None)
    lake = Lake(spark, args.lake)
    if args.command == "ingest":
        result = loading.ingest_landed(lake, deployment.landing, force=args.force)
    elif args.command == "clean":
        result = loading.backfill(lake, deployment, args.period)
    elif args.command == "build":
        report = loading.build_star(lake, deployment, raise_on_failure=args.fail_on_check)
        result = [r.asDict() for r in report.collect()]
    elif args.command == "refresh":
        period = args.period[0] if args.period else None
        _, report = loading.refresh_period(lake, deployment, period,
                                           raise_on_failure=args.fail_on_check)
        result = [r.asDict() for r in report.collect()]
    elif args.command == "update":
        result = loading.refresh_outdated(lake, deployment, raise_on_failure=args.fail_on_check)
    else:
        for row in lake.indicators.read().orderBy("vendor_id", "year_month").toLocalIterator():
            print(json.dumps(row.asDict(), default=str))
        return
    print(json.dumps(result, indent=2, default=str))


if __name__ == "__main__":
    main()

"""Command-line entry points: ``python -m ledgerline <command> ...``.

compliance-run     run the trade-area compliance jobs against a database
fill-rate-report   profile a table's column fill rates into one report file
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ledgerline")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("compliance-run", help="trade-area compliance for one run date")
    c.add_argument("--database", required=True)
    c.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
    c.add_argument("--retain-days", type=int, default=30)
    c.add_argument("--pass-no", type=int, default=1, choices=[1, 2, 3])
    c.add_argument("--tag", default=None, help="history partition tag (default: the run date)")
    c.add_argument("--warehouse", default=None, help="folder for new tables and stages")
    f = sub.add_parser("fill-rate-report", help="column fill rates of a table")
    f.add_argument("--table", required=True)
    f.add_argument("--folder", required=True)
    f.add_argument("--trim", action="store_true")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerline {args.command}").getOrCreate()
    if args.command == "compliance-run":
        from ledgerline.plans.trade_area import run_compliance_job

        state = run_compliance_job(spark, args.database, args.run_date, args.retain_days, args.pass_no,
                                   args.tag, args.warehouse)
        print(f"compliance state rows: {state.count()}")
    else:
        from ledgerline.plans.upkeep import fill_rates, publish_fill_rates

        prof = fill_rates(spark.table(args.table), args.trim)
        print(publish_fill_rates(prof, args.table, args.folder))


if __name__ == "__main__":
    main()

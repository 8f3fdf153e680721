"""Command-line entry points for the batch jobs, for ``spark-submit`` or ``python -m wattlake.cli``.

Examples::

    spark-submit -m wattlake.cli land --tables /data/telemetry --zone /lake/raw
    python -m wattlake.cli meter-minute --zone /lake/raw --out /lake/serving/meter_minute \\
        --start 2024-10-01 --end 2024-11-30
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from wattlake.config import prepare_session
from wattlake.plans import jobs, queries
from wattlake.plans.inputs import Inputs
from wattlake.sources import rawzone


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wattlake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    land = sub.add_parser("land", help="land exported readings in the raw zone (per sensor-day replace)")
    land.add_argument("--tables", required=True, help="folder holding readings_raw.parquet")
    land.add_argument("--zone", required=True)
    for name, help_text in (("meter-minute", "serve one-minute meter means for a day range"),
                            ("circuit-minute", "serve one-minute circuit means for a day range")):
        q = sub.add_parser(name, help=help_text)
        q.add_argument("--zone", required=True)
        q.add_argument("--out", required=True)
        q.add_argument("--start", required=True)
        q.add_argument("--end", required=True)
    hx = sub.add_parser("history-export", help="turn history replies into daily files and land them")
    hx.add_argument("--tables", required=True)
    hx.add_argument("--csv", required=True)
    hx.add_argument("--zone", required=True)
    rep = sub.add_parser("daily-reports", help="write daily, appliance and monthly energy tables")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--start", help="first local day to compute (default: all)")
    rep.add_argument("--end", help="last local day to compute")
    fill = sub.add_parser("merge-backfill", help="merge exported and streamed readings into the history")
    fill.add_argument("--tables", required=True)
    fill.add_argument("--history", required=True)
    fill.add_argument("--minutes", required=True, help="one-minute means, rebuilt for changed days")
    val = sub.add_parser("validate", help="split readings into clean rows, quarantine and a quality report")
    val.add_argument("--tables", required=True)
    val.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = prepare_session(SparkSession.builder.appName(f"wattlake-{args.job}").getOrCreate())
    if args.job == "land":
        rawzone.land_raw(Inputs(spark, args.tables).table("readings_raw"), args.zone)
    elif args.job == "meter-minute":
        jobs.run_meter_minute_batch(spark, args.zone, args.out, args.start, args.end)
    elif args.job == "circuit-minute":
        jobs.run_circuit_minute_batch(spark, args.zone, args.out, args.start, args.end)
    elif args.job == "history-export":
        inp = Inputs(spark, args.tables)
        jobs.run_history_export(inp.table("history_responses"), inp.table("sites"), args.csv, args.zone)
    elif args.job == "daily-reports":
        jobs.run_daily_energy_reports(Inputs(spark, args.tables), args.out, args.start, args.end)
    elif args.job == "merge-backfill":
        jobs.run_backfill_merge(queries.union_readings(spark, args.tables), args.history, args.minutes)
    elif args.job == "validate":
        inp = Inputs(spark, args.tables)
        jobs.run_validation(inp.typed(), inp.current(), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run a report job from the command line.

Start it through ``spark-submit``, or as a module: a job name, then ``--root`` with
the folder of the input tables.  ``--out`` names the report folder and ``--as-of`` the run time.

The job writes its sheets and outbox message under ``--out`` and prints the
manifest it returns.  Spark settings come from ``spark-submit`` or the
environment; the report settings of :mod:`shelfwatch.session` are added.
"""

from __future__ import annotations

import argparse

from .plans import jobs, team_reports
from .session import build_session

JOBS = {
    "price-alert": jobs.price_alert_job,
    "inventory-alert": jobs.inventory_alert_job,
    "cc-report": jobs.cc_report_job,
    "cc-team-report": team_reports.cc_team_report_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwatch", description="Run a shelfwatch report job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", default=None, help="report folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--as-of", default=None, help="run time in UTC, 'yyyy-MM-dd HH:mm:ss'")
    parser.add_argument("--domain", default=None, help="web shop host the alerts are scoped to")
    parser.add_argument("--team", default=None, help="the one team to report (default: all)")
    args = parser.parse_args(argv)
    params = {}
    if args.as_of:
        params["as_of"] = args.as_of
    if args.team and args.job == "cc-team-report":
        params["team_no"] = args.team
    if args.domain and args.job in ("price-alert", "inventory-alert"):
        params["domain"] = args.domain
    spark = build_session(app_name=f"shelfwatch-{args.job}")
    try:
        JOBS[args.job](spark, args.root, out_dir=args.out, **params).show(truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

"""Contact-center ranges, trends, totals and team reports, on hand-made activity."""

import io
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal

from conftest import data_dir
from shelfwatch.plans import jobs
from shelfwatch.plans.team_reports import cc_team_report_job
from shelfwatch.sources.sinks import read_outbox
from shelfwatch.sources.tables import SCHEMAS, table_path

NOW = datetime(2024, 3, 15, 14, 0)
S = timedelta(seconds=1)


def activity(i, ts, team="T1", agent="a", orders=1, interactions=4, revenue="10.00", region="US"):
    return (i, ts, agent, f"Name {agent}", team, f"Team {team}", "Boss", region, orders, None if revenue is None else Decimal(revenue), interactions, ts)


def write(spark, root, rows, recipients=()):
    spark.createDataFrame(rows, SCHEMAS["agent_activity"]).write.mode("overwrite").parquet(table_path(root, "agent_activity"))
    spark.createDataFrame(list(recipients), SCHEMAS["cc_recipients"]).write.mode("overwrite").parquet(table_path(root, "cc_recipients"))


def test_team_reports_hold_their_own_team_only(spark, scratch):
    # Made-up agents and addresses; one team number starts with a zero, one needs escaping in a path and in HTML.
    rows = [activity(1, NOW - S, "07", "amy"), activity(2, datetime(2024, 2, 1), "07", "bob"), activity(3, NOW - S, "7", "cyd"),
            activity(4, NOW - S, "a/b<", "dee"), activity(5, NOW - S, None, "eve")]
    write(spark, scratch, rows, [("07", "lead@x.example", "to", "Y"), ("7", "boss@x.example", "cc", "Y"), ("7", "old@x.example", "to", "N")])
    out = scratch + "/out"
    for _ in range(2):
        got = {r["team_no"]: r for r in cc_team_report_job(spark, scratch, out, as_of="2024-03-15 14:20:00").collect()}
    names = {"07": {"amy", "bob"}, "7": {"cyd"}, "a/b<": {"dee"}}
    assert set(got) == set(names)
    for team, row in got.items():
        assert {n for n in ("amy", "bob", "cyd", "dee", "eve") if f"Name {n}" in row["body"]} == names[team]
    assert (got["07"]["leaderboard_rows"], got["07"]["agent_rows"]) == (2, 2)
    assert (got["07"]["to_list"], got["7"]["to_list"], got["7"]["cc_list"]) == (["lead@x.example"], [], ["boss@x.example"])
    assert got["07"]["subject"] == "Hourly Report (07) - 03-15-2024 10:00:00" and "a/b&lt;" in got["a/b<"]["body"]

    # A later run in the hour replaces the messages, and takes back that of a team that has gone.
    write(spark, scratch, rows[:2])
    cc_team_report_job(spark, scratch, out, as_of="2024-03-15 14:50:00")
    quiet = cc_team_report_job(spark, scratch, out, team_no="none", as_of="2024-03-15 14:55:00").collect()
    assert [(r["team_no"], r["leaderboard_rows"]) for r in quiet] == [("none", 0)]
    assert sorted((r["audience"], r["to_list"]) for r in read_outbox(spark, out + "/outbox").collect()) == [("07", []), ("none", [])]


def test_exported_alert_tables_have_titles(spark, scratch):
    root = data_dir("sf0.01")
    rows = jobs.price_alert_export(spark, root, folder=scratch).collect()
    assert {r["entity"] for r in rows} == {"brand", "vendor"} and all(r["cost_up_share"].endswith("%") for r in rows)
    for entity in ("brand", "vendor"):
        titles = spark.read.option("header", True).csv(f"{scratch}/{entity}").columns
        assert len(set(titles)) == 10 and not set(titles) & set(rows[0].asDict())

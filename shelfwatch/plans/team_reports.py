"""Hourly contact-center reports of single teams, each addressed to the team's own recipients.

All teams are reported in one job: the tables are written partitioned by team, and every
team's message is rendered from its own rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_ts, report_stamp, ts_lit
from ..operators import kpi
from ..operators.render import BOARD_STYLE, join_sections
from ..sources.sinks import read_dataset, replace_messages, upsert_outbox
from ..sources.tables import literal_frame
from .contact_center import PERIOD_TITLES, ContactCenterReport, agent_tables, leaderboard_tables
from .jobs import default_out_dir, run_folder

REPORT = "cc_team"


def _write_by_team(rows: DataFrame, path: str) -> DataFrame:
    """Write rows into one folder per ``team``, in place of all earlier ones, and read them back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("team").parquet(path)
    return read_dataset(rows.sparkSession, path, rows.schema)


def team_messages(teams: DataFrame, board: DataFrame, agents: DataFrame, recipients: DataFrame, stamp: str) -> DataFrame:
    """One message for each of ``teams``, with its leaderboard and agent rows only, and the counts of both.

    ``board`` and ``agents`` have the team that a row is shown to in ``team``; agent tables include Total rows.
    """
    parts = []
    for at, (period, title) in enumerate(PERIOD_TITLES.items()):
        for order, (tables, rows, what) in enumerate(((leaderboard_tables, board, "team"), (agent_tables, agents, "agents"))):
            table = tables(rows.where(F.col("period") == period), ["team"])
            parts.append(table.withColumns({"section_order": F.lit(2 * at + order), "title": F.lit(f"{title} - {what}")}))
    sections = parts[0]
    for part in parts[1:]:
        sections = sections.unionByName(part)
    bodies = join_sections(sections, ["team"], BOARD_STYLE, "", "").select("team", "body")
    counts = board.select("team", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        agents.where(F.col("agent_no") != "Total").select("team", F.lit(0).alias("b"), F.lit(1).alias("a")))
    counts = counts.groupBy("team").agg(F.sum("b").alias("leaderboard_rows"), F.sum("a").alias("agent_rows"))
    told = teams.join(bodies, "team", "left").join(counts, "team", "left").join(recipients.withColumnRenamed("team_no", "team"), "team", "left")
    nobody = F.array().cast("array<string>")
    return told.select(
        F.col("team").alias("team_no"), F.concat(F.lit("Hourly Report ("), "team", F.lit(f") - {stamp}")).alias("subject"),
        F.coalesce("to_list", nobody).alias("to_list"), F.coalesce("cc_list", nobody).alias("cc_list"),
        F.coalesce("body", F.lit("<!DOCTYPE html><html><body><p>No activity in these periods.</p></body></html>")).alias("body"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("leaderboard_rows", "agent_rows")))


def cc_team_report_job(spark: SparkSession, root: str, out_dir: str | None = None, team_no: str | None = None, **params) -> DataFrame:
    """Write each team's tables and its message; a rerun in the same clock hour replaces them.

    ``team_no`` reports one team, also without activity; by default all teams with activity are reported.
    """
    out_dir = out_dir or default_out_dir(spark, root)
    report = ContactCenterReport.at(spark, root, **params)
    hour = parse_ts(report.config.as_of).replace(minute=0, second=0, microsecond=0)
    # A team's own run has a folder of its own, so that neither run removes what the other wrote.
    scope = "all" if team_no is None else f"one_{hashlib.sha1(team_no.encode()).hexdigest()[:12]}"
    folder = f"{run_folder(out_dir, REPORT, hour)}/{scope}"
    sums = _write_by_team(kpi.for_team(report.sums(), team_no).where("team_no is not null").withColumn("team", F.col("team_no")), f"{folder}/sums")
    board = _write_by_team(kpi.team_leaderboard(sums).withColumn("team", F.col("team_no")), f"{folder}/leaderboard")
    agents = _write_by_team(kpi.agents_with_totals(sums).withColumn("team", F.col("group_team")), f"{folder}/agents")
    teams = literal_frame(spark, [(team_no,)], "team string") if team_no is not None else board.select("team").distinct()
    made = team_messages(teams, board, agents, report.recipient_lists(), report_stamp(report.config.as_of, hourly=True))
    made.write.mode("overwrite").parquet(f"{folder}/messages")
    messages = read_dataset(spark, f"{folder}/messages", made.schema)
    outgoing = messages.select(F.lit(REPORT).alias("report"), F.col("team_no").alias("audience"), ts_lit(hour).alias("as_of"), "subject",
                               "to_list", "cc_list", F.lit(None).cast("string").alias("attachment_name"), "body")
    if team_no is None:
        replace_messages(outgoing, f"{out_dir}/outbox", REPORT, ts_lit(hour))
    else:
        upsert_outbox(outgoing, f"{out_dir}/outbox")
    return messages.orderBy("team_no")

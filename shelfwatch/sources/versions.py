"""Version selection over a commit log, and snapshots of versioned tables.

A versioned table is stored as one full snapshot per version (a ``version``
column, ideally also the partition column).  The commit log has one row per
``(table_name, version)`` with its commit time and operation.  Baselines are
resolved for every table in one small job; the chosen version pair is then
applied as literal filters so each snapshot scan prunes to its own version.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

DEFAULT_OPERATION = "MERGE"
# Operation that writes each table in the inventory alert's gap baseline.
GAP_OPERATIONS = {"product": "MERGE", "shipping": "CREATE OR REPLACE TABLE AS SELECT"}


class InsufficientHistory(RuntimeError):
    """Raised when a table has too few qualifying commits to pick a baseline."""


def recent_commits(commits: DataFrame, operation: str = DEFAULT_OPERATION, n: int = 20) -> DataFrame:
    """The newest ``n`` commits of one operation per table, ranked 0 (newest) upward.

    Ties on commit time are broken by the larger version.  The window is per
    table name over a commit log, which holds one row per commit.
    """
    w = Window.partitionBy("table_name").orderBy(F.col("committed_at").desc(), F.col("version").desc())
    # A commit log holds one row per commit, so it is ranked in a single task:
    # one partition satisfies the per-table windows and groupings that follow
    # without any shuffle.
    return (commits.where(F.col("operation") == F.lit(operation)).coalesce(1)
            .select("table_name", "version", "committed_at", "operation",
                    (F.row_number().over(w) - 1).cast("int").alias("rank"))
            .where(F.col("rank") < n))


def baseline_by_lookback(commits: DataFrame, operation: str = DEFAULT_OPERATION, n: int = 20,
                         lookback_s: int = 86400, settle_s: int = 900) -> DataFrame:
    """Current version and the version nearest ``lookback_s`` before it, per table.

    Among the ``n`` newest commits of ``operation``, rank 0 is current.  From
    ranks 1 and up the commit nearest ``t0 - lookback_s`` (whole seconds) wins,
    a tie going to the newer one.  When the next newer commit is more than 0 and
    less than ``settle_s`` seconds newer, it is taken instead (one step only; it
    may be rank 0).  ``previous_version`` is NULL with a single commit.
    """
    ranked = recent_commits(commits, operation, n)
    w = Window.partitionBy("table_name").orderBy("rank")
    with_neighbour = ranked.select(
        "table_name", "version", "rank",
        F.unix_timestamp("committed_at").alias("t"),
        F.lag("version").over(w).alias("newer_version"),
        F.lag(F.unix_timestamp("committed_at")).over(w).alias("newer_t"),
    )
    # At most n candidates per table: the list is bounded by the commit cap.
    per_table = with_neighbour.groupBy("table_name").agg(
        F.max(F.when(F.col("rank") == 0, F.col("version"))).alias("current_version"),
        F.max(F.when(F.col("rank") == 0, F.col("t"))).alias("t0"),
        F.collect_list(F.when(F.col("rank") >= 1, F.struct(
            "t", "rank", "version", "newer_version", "newer_t"))).alias("candidates"),
    )
    # Pick the candidate nearest the target time; ties go to the smaller rank.
    target = F.col("t0") - F.lit(lookback_s)
    best = F.aggregate(
        F.col("candidates"), F.lit(None).cast(
            "struct<d:bigint,rank:int,version:bigint,newer_version:bigint,gap:bigint>"),
        lambda acc, c: F.when(
            acc.isNull()
            | (F.abs(c["t"] - target) < acc["d"])
            | ((F.abs(c["t"] - target) == acc["d"]) & (c["rank"] < acc["rank"])),
            F.struct(F.abs(c["t"] - target).alias("d"), c["rank"].alias("rank"),
                     c["version"].alias("version"), c["newer_version"].alias("newer_version"),
                     (c["newer_t"] - c["t"]).alias("gap"))).otherwise(acc))
    chosen = per_table.select("table_name", "current_version", best.alias("b"))
    step = (F.col("b.gap") > 0) & (F.col("b.gap") < F.lit(settle_s))
    return chosen.select(
        "table_name", "current_version",
        F.when(F.col("b").isNull(), F.lit(None).cast("bigint"))
         .when(step, F.col("b.newer_version")).otherwise(F.col("b.version")).alias("previous_version"))


def baseline_by_gap(commits: DataFrame, operations: dict[str, str] | None = None, n: int = 10,
                    gap_s: int = 3600) -> DataFrame:
    """Current version and the second-newest, or third-newest when the newest two are close.

    Each table uses its own operation (``operations`` maps table name to
    operation).  If rank 0 minus rank 1 is under ``gap_s`` seconds the previous
    version is rank 2, else rank 1; NULL when that rank does not exist.
    """
    operations = operations or GAP_OPERATIONS
    parts = []
    for table_name, operation in operations.items():
        parts.append(recent_commits(commits.where(F.col("table_name") == table_name), operation, n))
    ranked = parts[0]
    for p in parts[1:]:
        ranked = ranked.unionByName(p)

    def at(rank: int, what: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(what)))

    per_table = ranked.groupBy("table_name").agg(
        F.first("operation").alias("operation"),
        at(0, "version").alias("v0"), at(1, "version").alias("v1"), at(2, "version").alias("v2"),
        F.max(F.when(F.col("rank") == 0, F.unix_timestamp("committed_at"))).alias("t0"),
        F.max(F.when(F.col("rank") == 1, F.unix_timestamp("committed_at"))).alias("t1"),
    )
    close = (F.col("t0") - F.col("t1")) < F.lit(gap_s)
    return per_table.select(
        "table_name", "operation", F.col("v0").alias("current_version"),
        F.when(F.col("v1").isNull(), F.lit(None).cast("bigint"))
         .when(close, F.col("v2")).otherwise(F.col("v1")).alias("previous_version"))


@dataclass(frozen=True)
class VersionPair:
    """The two versions of one table a report compares."""

    table_name: str
    current: int
    previous: int


def versions_or_baseline(table_name: str, current: int | None, previous: int | None,
                         baselines: Callable[[], DataFrame]) -> VersionPair:
    """The given versions of a table; only what is missing is read from its baseline, one small row."""
    if current is not None and previous is not None:
        return VersionPair(table_name, current, previous)
    row = baselines().where(F.col("table_name") == table_name).select("current_version", "previous_version").first()
    found = row or {"current_version": None, "previous_version": None}
    current = current if current is not None else found["current_version"]
    previous = previous if previous is not None else found["previous_version"]
    if current is None or previous is None:
        raise InsufficientHistory(f"the commit log of table {table_name!r} has no earlier commit to compare with: "
                                  "there are too few qualifying commits, or they are too close together")
    return VersionPair(table_name, int(current), int(previous))


def snapshot_at_version(history: DataFrame, version: int) -> DataFrame:
    """All rows of one version of a snapshot table (a literal filter, so it prunes); none for ``None``."""
    if version is None:
        return history.where(F.lit(False))
    return history.where(F.col("version") == F.lit(int(version)))


def newest_version(history: DataFrame) -> int | None:
    """The newest version present in a snapshot table (one scalar)."""
    row = history.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])

"""Per-entity summaries of a diff: rise shares, change rates and mean changes.

Numerators count diff rows while denominators count distinct part numbers, so
a share can exceed 100.  Each summary is one grouped aggregate; the distinct
count is planned by Spark as a two-level aggregate keyed first by
``(group, mpn)``, so a hot brand is spread over its part numbers and
combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, share_pct
from .diff import Metric

# Rate columns of the inventory summary, each the mean of one 0/1 mark.
RATE_MARKS = [
    ("back_in_stock_rate", "back_in_stock"),
    ("out_of_stock_rate", "out_of_stock"),
    ("cost_rate", "cost_mark"),
    ("price_rate", "price_mark"),
    ("ship_cost_rate", "ship_cost_mark"),
    ("ship_price_rate", "ship_price_mark"),
]


def increase_counts(scoped: DataFrame, group_cols: list[str], above: float = 5.0) -> DataFrame:
    """Distinct part numbers and the rows whose cost (price) rose more than ``above`` percent."""
    return scoped.groupBy(*group_cols).agg(
        F.count_distinct("mpn").alias("total_mpn"),
        F.count_if(F.col("cost_pct") > F.lit(above)).alias("cost_up_count"),
        F.count_if(F.col("price_pct") > F.lit(above)).alias("price_up_count"),
    )


def with_shares(counts: DataFrame, total_col: str = "total_mpn") -> DataFrame:
    """Add ``cost_up_share`` and ``price_up_share`` as percentages of ``total_col``."""
    return counts.withColumns({
        "cost_up_share": share_pct(F.col("cost_up_count"), F.col(total_col)),
        "price_up_share": share_pct(F.col("price_up_count"), F.col(total_col)),
    })


def both_shares_above(above: float = 4.99) -> Column:
    """Alert condition of the price alert: both shares above the threshold (NULL never)."""
    return F.coalesce((F.col("cost_up_share") > F.lit(above)) & (F.col("price_up_share") > F.lit(above)),
                      F.lit(False))


def change_rates(scoped: DataFrame, group_cols: list[str]) -> DataFrame:
    """Matched part numbers and the six change rates per group."""
    sums = [F.sum(mark).alias(f"_{rate}") for rate, mark in RATE_MARKS]
    agg = scoped.groupBy(*group_cols).agg(F.count_distinct("mpn").alias("mpn_changed"), *sums)
    return agg.select(*group_cols, "mpn_changed",
                      *[share_pct(F.col(f"_{rate}"), F.col("mpn_changed")).alias(rate)
                        for rate, _ in RATE_MARKS])


def any_rate_at_least(at_least: float = 5.0) -> Column:
    """Alert condition of the inventory alert: any of the six rates at least the threshold."""
    cond = F.lit(False)
    for rate, _ in RATE_MARKS:
        cond = cond | F.coalesce(F.col(rate) >= F.lit(at_least), F.lit(False))
    return cond


def average_changes(diff: DataFrame, group_cols: list[str], metrics: list[Metric]) -> DataFrame:
    """Unrounded mean percent change per group and metric, unchanged rows included as 0."""
    return diff.groupBy(*group_cols).agg(*[exact_mean(m.pct).alias(f"avg_{m.pct}") for m in metrics])


def any_mean_above(metrics: list[Metric], above: float = 4.99) -> Column:
    cond = F.lit(False)
    for m in metrics:
        cond = cond | F.coalesce(F.col(f"avg_{m.pct}") > F.lit(above), F.lit(False))
    return cond


def any_change(metrics: list[Metric]) -> Column:
    """At least one of the metrics' percent changes is not 0."""
    cond = F.lit(False)
    for m in metrics:
        cond = cond | (F.col(m.pct) != 0)
    return cond


def alert_order(df: DataFrame, *keys: str, flag: str = "top_flag") -> DataFrame:
    """Sort ``'Yes'`` before ``'No'``, then by ``keys`` (the final, only sort of a sheet)."""
    return df.orderBy(F.when(F.col(flag) == "Yes", F.lit(0)).otherwise(F.lit(1)),
                      *[F.col(k).asc_nulls_last() for k in keys])

"""Checks of the versioned inputs before they are diffed.

Each audit is one pass of grouped aggregates over the snapshot table: rows are
first collapsed to ``(all columns) -> multiplicity``, which yields exact-repeat
counts and keeps every later aggregate over the collapsed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.diff import DIFF_KEYS
from ..sources.tables import SCHEMAS, Tables


def _columns(name: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in SCHEMAS[name].split(",")]


def product_snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per product version: rows, exact repeats, NULL key parts, repeated keys, unsellable rows, ids."""
    pv = Tables(spark, root).products
    collapsed = pv.groupBy(*_columns("product_versions")).agg(F.count(F.lit(1)).alias("n"))
    null_key = F.lit(False)
    for k in DIFF_KEYS:
        null_key = null_key | F.col(k).isNull()
    unsellable = F.col("forsale").isNull() | (F.col("forsale") == "no")
    base = collapsed.groupBy("version").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(unsellable, F.col("n"))), F.lit(0)).alias("unsellable_rows"),
        F.count_distinct("id").alias("distinct_ids"))
    keyed = collapsed.where(~null_key).groupBy("version", *DIFF_KEYS).agg(F.sum("n").alias("k"))
    repeated = keyed.groupBy("version").agg(F.count_if(F.col("k") > 1).alias("repeated_keys"))
    out = base.join(repeated, on="version", how="left")
    return out.select("version", F.col("rows").cast("long"), F.col("repeated_rows").cast("long"),
                      F.col("null_key_rows").cast("long"),
                      F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("long").alias("repeated_keys"),
                      F.col("unsellable_rows").cast("long"), F.col("distinct_ids").cast("long")) \
        .orderBy("version")


def shipping_snapshot_audit(spark: SparkSession, root: str, zone: int = 1) -> DataFrame:
    """Per shipping version: rows, exact repeats, zone rows, multi-rate pairs, NULL costs, products."""
    sv = Tables(spark, root).shipping
    collapsed = sv.groupBy(*_columns("shipping_versions")).agg(F.count(F.lit(1)).alias("n"))
    in_zone = F.col("shipping_zone_id") == F.lit(zone)
    base = collapsed.groupBy("version").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(in_zone, F.col("n"))), F.lit(0)).alias("zone1_rows"),
        F.coalesce(F.sum(F.when(F.col("shipping_cost").isNull(), F.col("n"))), F.lit(0)).alias("null_cost_rows"),
        F.count_distinct("product_id").alias("products"))
    pairs = collapsed.where(in_zone).groupBy("version", "product_id", "vendor_id").agg(F.sum("n").alias("k"))
    multi = pairs.groupBy("version").agg(F.count_if(F.col("k") > 1).alias("multi_rate_pairs"))
    out = base.join(multi, on="version", how="left")
    return out.select("version", F.col("rows").cast("long"), F.col("repeated_rows").cast("long"),
                      F.col("zone1_rows").cast("long"),
                      F.coalesce(F.col("multi_rate_pairs"), F.lit(0)).cast("long").alias("multi_rate_pairs"),
                      F.col("null_cost_rows").cast("long"), F.col("products").cast("long")) \
        .orderBy("version")


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Committed versions against stored snapshots, per table, in both directions."""
    t = Tables(spark, root)
    commits = t.commits.where(F.col("table_name").isin("product", "shipping")) \
        .groupBy("table_name", "version").agg(F.first("operation").alias("operation"),
                                              F.first("committed_at").alias("committed_at"))
    stored = (t.products.groupBy("version").agg(F.count(F.lit(1)).alias("snapshot_rows"))
              .withColumn("table_name", F.lit("product"))
              .unionByName(t.shipping.groupBy("version").agg(F.count(F.lit(1)).alias("snapshot_rows"))
                           .withColumn("table_name", F.lit("shipping"))))
    out = commits.join(stored, on=["table_name", "version"], how="full_outer")
    return out.select("table_name", "version", "operation", "committed_at",
                      F.coalesce(F.col("snapshot_rows"), F.lit(0)).cast("long").alias("snapshot_rows")) \
        .orderBy("table_name", "version")

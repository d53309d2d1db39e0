"""Histories over all versions of a snapshot table: unbroken states, and distinct counts kept as sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import read_or_empty

#: What a change of makes a new entry in a product's history.
PRODUCT_STATE = ["id", "today_vendor_id", "total_quantity", "today_cost", "today_price", "forsale"]
SKETCH_SCHEMA = "manufacturer_id bigint, sketch binary, version bigint"
#: Sketches have 2 to this power registers; estimates are then off by about one percent.
SKETCH_SIZE = 13


def version_steps(history: DataFrame, commits: DataFrame, table_name: str) -> DataFrame:
    """The versions present in ``history``, numbered from 1, with their own commit time and that of the next one."""
    times = commits.where(F.col("table_name") == table_name).groupBy("version").agg(F.max("committed_at").alias("committed_at"))
    order = Window.orderBy("version")  # one row per version
    return history.select("version").distinct().join(times, "version", "left").select(
        F.row_number().over(order).alias("step"), "version", "committed_at",
        F.lead("committed_at").over(order).alias("next_committed_at"), F.lead("version").over(order).isNull().alias("newest"))


def change_history(history: DataFrame, commits: DataFrame, state: list[str] = PRODUCT_STATE, table_name: str = "product") -> DataFrame:
    """One row per distinct state and unbroken run of versions that hold it.

    The snapshots are shuffled once, by state; a state's versions are then told as runs without another
    exchange.  Repeating each row for its versions gives back all distinct states of every version.
    """
    # One row per version, of which a commit log has few.
    steps = F.broadcast(version_steps(history, commits, table_name))
    held = history.join(steps, "version").groupBy(*state).agg(F.sort_array(F.collect_set("step")).alias("steps"))
    each = held.select(*state, F.posexplode("steps").alias("nth", "step"))
    runs = each.groupBy(*state, (F.col("step") - F.col("nth")).alias("run")).agg(F.min("step").alias("first"), F.max("step").alias("last"))
    start = steps.select(F.col("step").alias("first"), F.col("version").alias("from_version"), F.col("committed_at").alias("valid_from"))
    end = steps.select(F.col("step").alias("last"), F.col("version").alias("to_version"), F.col("next_committed_at").alias("valid_to"), F.col("newest").alias("is_current"))
    return runs.join(start, "first").join(end, "last").select(*state, "from_version", "to_version", "valid_from", "valid_to", "is_current")


def store_size_sketches(history: DataFrame, path: str) -> DataFrame:
    """Add a sketch of the part numbers of each brand for every version that ``path`` lacks, and return all sketches.

    Each version has a folder of its own, which appears as a whole.  Versions that have one are not read again,
    and a run that was stopped goes on with those that are missing.
    """
    spark = history.sparkSession
    stored = read_or_empty(spark, path, SKETCH_SCHEMA).select("version").distinct()
    # Version numbers only, a handful per run.
    missing = [r["version"] for r in history.select("version").distinct().join(stored, "version", "left_anti").collect()]
    if missing:
        sketches = history.where(F.col("version").isin(missing)).groupBy("version", "manufacturer_id").agg(F.hll_sketch_agg("mpn", F.lit(SKETCH_SIZE)).alias("sketch"))
        sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path)
    return read_or_empty(spark, path, SKETCH_SCHEMA)


def catalog_sizes(sketches: DataFrame) -> DataFrame:
    """Estimated part numbers of each brand in every version, and in it and all older ones together."""
    so_far = Window.partitionBy("manufacturer_id").orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select("version", "manufacturer_id", F.hll_sketch_estimate("sketch").cast("double").alias("est_mpn"),
                           F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("est_ever"))

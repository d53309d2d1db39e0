"""Clean loads of the two append-only feeds: one row per line or activity.

Replayed batches repeat a row with the same key and the same values; late
rows are kept under their own dates.  Deduplication is a grouped aggregate on
the key with map-side partial aggregation, so a key replayed many times is
collapsed before the shuffle.  The target is overwritten as a whole, so a
rerun or a restart after a failure leaves exactly one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.sinks import read_dataset, source_key, work_dir, write_dataset
from ..sources.tables import Tables


def load_deduplicated(feed: DataFrame, key: str, target: str) -> DataFrame:
    """Write ``feed`` with one row per ``key`` to ``target`` and return the written table."""
    write_dataset(feed.dropDuplicates([key]), target)
    return read_dataset(feed.sparkSession, target, feed.schema)


def _target(spark: SparkSession, root: str, name: str, target: str | None) -> str:
    return target or work_dir(spark, "shelfwatch", source_key(root), "clean", name)


def revenue_lines_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The sales-line feed with one row per ``line_id``."""
    feed = Tables(spark, root).sales
    return load_deduplicated(feed, "line_id", _target(spark, root, "revenue_lines", target))


def agent_activity_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Contact-center activity with one row per ``activity_id``."""
    feed = Tables(spark, root).activity
    return load_deduplicated(feed, "activity_id", _target(spark, root, "agent_activity", target))

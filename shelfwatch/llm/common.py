"""Helpers shared by the corpus operators: saved intermediates, text batches, hot keys, components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import work_dir

#: A group that holds more than this share of all rows is spread over SPREAD tasks when facts are joined to it.
HOT_SHARE = 1 / 500
SPREAD = 64


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the cluster's shared checkpoint folder, never used by an earlier run."""
    return work_dir(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then read finished files: lost executors cost no recomputation,
    and ids that a step hands out stay what they were.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_runs(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column as ``(first row, bytes, row offsets)``; a null text counts as empty.

    A slice holds whole texts of about ``most_bytes`` in all, or one longer text.
    """
    values = batch.column(column).cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1 + values.offset)[values.offset:]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(values):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def only_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose first column another row has too, or whose ``shared`` is already true; rows come sorted by the first column.

    It needs no more than a batch in memory, however many rows share a value.
    """
    held = None
    for b in batches:
        if held is not None:
            b = pa.concat_batches([held, b])
        if not b.num_rows:
            continue
        key, shared = b.column(0).to_numpy(), b.column("shared").to_numpy(zero_copy_only=False).astype(bool)
        same = key[1:] == key[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        b = b.set_column(b.schema.get_field_index("shared"), "shared", pa.array(shared))
        yield b.slice(0, b.num_rows - 1).filter(pa.array(shared[:-1]))
        held = b.slice(b.num_rows - 1)  # the next batch may go on with this value
    if held is not None:
        yield held.filter(held.column("shared"))


def marked_shared(keys: np.ndarray, common: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order, ``salt`` and ``shared`` for a batch of keys that :func:`only_shared` will see by key and salt.

    Keys that the batch has ``common`` times are known to be shared; they are salted, so that no task
    gets all rows of one.  One row of each still goes without salt, to tell rarer batches.
    """
    order = np.argsort(keys, kind="stable")
    if not len(keys):
        return order, order, order.astype(bool)
    ordered = keys[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    times = np.diff(np.append(start, len(keys)))
    times = np.repeat(times, times)
    salt = np.where(times >= common, 1 + np.arange(len(keys)) % SPREAD, 0)
    salt[start] = 0
    return order, salt, times > 1


def join_group_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left-join one fact row per group to the group's rows, with large groups spread over many tasks.

    ``facts`` has one row per ``key`` and the group's row count in ``size``.  At
    most ``1 / HOT_SHARE`` groups can hold more than ``HOT_SHARE`` of ``total``
    rows, so their keys are a bounded broadcast; only their facts are repeated.
    """
    hot = facts.where(F.col(size) > max(1000, int(total * HOT_SHARE))).select(key, F.lit(True).alias("_hot"))
    salt = F.when(F.col("_hot"), F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")).otherwise(0)
    left = rows.join(F.broadcast(hot), key, "left").withColumn("_salt", salt).drop("_hot")
    copies = F.when(F.col(size) > max(1000, int(total * HOT_SHARE)), F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    right = facts.withColumn("_salt", F.explode(F.coalesce(copies, F.array(F.lit(0)))))
    return left.join(right, [key, "_salt"], "left").drop("_salt")


def components(edges: DataFrame, name: str = "links", most_rounds: int = 60) -> DataFrame:
    """Connected components of ``edges`` (long columns ``a`` and ``b``) as ``(node, component)``.

    ``component`` is the smallest node reachable.  Each round links every node's
    neighbours to the smallest node around it, which halves the length of paths,
    until nothing changes.  The edges never leave Spark; a round reads what the
    round before has written.  Nodes without an edge to another node are left out.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    for _ in range(most_rounds):
        # Larger neighbours take the smallest node around, then smaller ones do.
        around = both(current)
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        star = large.join(small, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        following = saved(star.select("e.*").where("a <> b").distinct(), name)
        if following.exceptAll(current).isEmpty() and current.exceptAll(following).isEmpty():
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        current = following
    raise RuntimeError(f"the components of {name} did not settle in {most_rounds} rounds")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

"""Sinks: report sheets as datasets, and the idempotent message outbox.

Every write either overwrites a folder the job owns (sheets, loads) or
replaces only the partitions of the keys it writes (the outbox), so a rerun
after a failure replaces its own outputs instead of adding to them.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from .tables import literal_frame

OUTBOX_SCHEMA = (
    "subject string, to_list array<string>, cc_list array<string>, attachment_name string, "
    "body string, as_of timestamp, report string, audience string, run string"
)
OUTBOX_COLUMNS = ["report", "audience", "as_of", "subject", "to_list", "cc_list", "attachment_name", "body"]

# Values are read as they were written: blanks at their ends, line breaks and quotes stay, and \N tells
# a missing value from an empty text.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "multiLine": True, "escape": '"', "nullValue": "\\N"}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    In local mode without that setting a private temporary folder is used and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="shelfwatch-")
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts])


def source_key(root: str) -> str:
    """A short stable folder name for one input folder, so runs over different inputs never collide."""
    name = re.sub(r"[^0-9A-Za-z]+", "_", os.path.basename(os.path.normpath(root))).strip("_") or "data"
    full = root if "://" in root else os.path.abspath(root)
    digest = hashlib.sha1(full.rstrip("/").encode()).hexdigest()[:10]
    return f"{name}_{digest}"


def slug(name: str) -> str:
    """A folder-safe form of a sheet name."""
    return re.sub(r"[^0-9A-Za-z]+", "_", name).strip("_").lower()


def register_views(frames: dict[str, DataFrame]) -> None:
    """Publish named intermediates as session views, so SQL users can query them by name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df`` (text formats get a header row)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def read_dataset(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


def write_sheets(sheets: dict[str, DataFrame], folder: str, report: str, fmt: str = "parquet") -> DataFrame:
    """Write each named sheet under ``folder/report/<sheet>`` and return a manifest.

    The manifest ``(report, sheet, rows, columns)`` counts the rows read back
    from each written dataset; empty sheets are written and listed with 0.
    """
    spark = next(iter(sheets.values())).sparkSession
    parts = []
    for name, df in sheets.items():
        path = f"{folder.rstrip('/')}/{slug(report)}/{slug(name)}"
        write_dataset(df, path, fmt)
        back = read_dataset(spark, path, df.schema, fmt)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(report).alias("report"), F.lit(name).alias("sheet"), F.col("rows").cast("long"),
            F.lit(len(df.columns)).alias("columns")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest


def bucketed_table(rows: DataFrame, name: str, keys: list[str], buckets: int) -> DataFrame:
    """``rows`` as a catalog table in sorted buckets of ``keys``; a table of that name is used as it is.

    Tables with equal buckets join on these keys without a shuffle.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        path = work_dir(spark, "shelfwatch", "buckets", f"{name}_{uuid.uuid4().hex}")
        (rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name))
    return spark.table(name)


def sheet_path(folder: str, report: str, sheet: str) -> str:
    return f"{folder.rstrip('/')}/{slug(report)}/{slug(sheet)}"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet dataset; one that was never written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_frame(spark, [], schema)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox table; withdrawn messages are left out."""
    return read_or_empty(spark, path, OUTBOX_SCHEMA).where(F.col("subject").isNotNull()).select(*OUTBOX_COLUMNS)


def upsert_outbox(messages: DataFrame, path: str) -> DataFrame:
    """Merge messages into the outbox keyed by ``(report, audience, as_of)``.

    The outbox is partitioned by the key and written with dynamic partition
    overwrite: a key present in ``messages`` replaces its old message, every
    other key is untouched, and running the same merge again changes nothing.
    ``messages`` carries the outbox columns, ``as_of`` included.
    """
    # The run key is the run time in epoch seconds, independent of the session time zone; parts of a second follow a dot.
    parts = F.unix_micros("as_of") % 1_000_000
    run = F.concat(F.unix_seconds("as_of").cast("string"), F.when(parts != 0, F.format_string(".%06d", parts)).otherwise(""))
    rows = messages.select(*OUTBOX_COLUMNS).withColumn("run", run)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report", "audience", "run").parquet(path))
    return read_outbox(messages.sparkSession, path)


def replace_message(message: DataFrame, path: str, report: str, as_of: Column, audience: str = "all") -> DataFrame:
    """Make ``message`` (one row or none) the outbox's only message for its key.

    Without a row, the key's earlier message is withdrawn: a row without a
    subject takes its place.
    """
    key = message.sparkSession.range(1).select(F.lit(report).alias("report"), F.lit(audience).alias("audience"), as_of.alias("as_of"))
    return upsert_outbox(key.join(message, on=["report", "audience"], how="left"), path)


def replace_messages(messages: DataFrame, path: str, report: str, as_of: Column) -> DataFrame:
    """Make ``messages`` the only ones of a report and run time; earlier ones to other audiences are withdrawn."""
    earlier = read_outbox(messages.sparkSession, path).where((F.col("report") == report) & (F.col("as_of") == as_of))
    gone = earlier.join(messages, "audience", "left_anti").select("report", "audience", "as_of")
    return upsert_outbox(messages.unionByName(gone, allowMissingColumns=True), path)

"""A history of past price alerts, read back from their exported tables.

Exports hold text for readers.  Loading them turns every cell into a value again; rows with a
cell that can't be read are set aside as they are, so that someone can look at them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import date_value, pct_value, ts_lit, whole_value
from ..sources.sinks import read_dataset, read_or_empty
from .jobs import default_out_dir, run_folder, titled_columns, write_alert_tables
from .price_followups import missed_days

#: How each exported column is read; the others stay text.
READERS = {"id": whole_value, "total_mpn": whole_value, "cost_up_count": whole_value, "cost_up_share": pct_value,
           "price_up_count": whole_value, "price_up_share": pct_value, "last_promo_end": date_value}
EXPORTED = ["domain", "top_flag", "id", "name", "total_mpn", "cost_up_count", "cost_up_share", "price_up_count", "price_up_share", "last_promo_end"]
TEXT_ROWS = "as_of timestamp, entity string, " + ", ".join(f"{c} string" for c in EXPORTED)
HISTORY = ("as_of timestamp, entity string, domain string, top_flag string, id bigint, name string, total_mpn bigint, cost_up_count bigint, "
           "cost_up_share double, price_up_count bigint, price_up_share double, last_promo_end date")


def exported_rows(spark: SparkSession, reports: dict[datetime | str, str], fmt: str = "csv") -> DataFrame:
    """The rows of exported reports, given as run time and folder; every value is the text in the export."""
    parts = spark.createDataFrame([], TEXT_ROWS)
    for as_of, folder in reports.items():
        for entity in ("brand", "vendor"):
            titles = titled_columns(EXPORTED, entity).values()
            table = read_dataset(spark, f"{folder.rstrip('/')}/{entity}", ", ".join(f"`{t}` string" for t in titles), fmt)
            parts = parts.union(table.toDF(*EXPORTED).select(ts_lit(as_of).alias("as_of"), F.lit(entity).alias("entity"), *EXPORTED))
    return parts


def unreadable() -> Column:
    """Whether a row of texts has a cell that is neither missing nor of its column's type."""
    broken = F.lit(False)
    for name, reader in READERS.items():
        missing = F.col(name).isin("", "-") if reader is date_value else F.col(name) == ""
        broken |= F.col(name).isNotNull() & ~missing & reader(name).isNull()
    return broken


def _replace_reports(rows: DataFrame, as_ofs: list, path: str) -> None:
    """Write ``rows`` in place of all earlier ones of their reports, one folder per report.

    Each report also gets a row without an entity, so that one without rows replaces its earlier ones too.
    """
    marks = rows.sparkSession.range(1).select(F.explode(F.array(*map(ts_lit, as_ofs))).alias("as_of"))
    marked = rows.unionByName(marks, allowMissingColumns=True).withColumn("run", F.unix_micros("as_of"))
    marked.repartition("run").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def load_exports(spark: SparkSession, reports: dict[datetime | str, str], out_dir: str, fmt: str = "csv") -> DataFrame:
    """Load exported reports into ``out_dir/price_history`` and return the whole history.

    Rows with unreadable cells go to ``out_dir/price_history_unreadable`` with their text unchanged.
    Loading a report again replaces its rows in both; other reports stay.
    """
    if reports:
        texts = exported_rows(spark, reports, fmt)
        _replace_reports(texts.where(unreadable()), list(reports), f"{out_dir}/price_history_unreadable")
        plain = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("domain", "top_flag", "name")]
        values = texts.where(~unreadable()).withColumns({c: reader(c) for c, reader in READERS.items()})
        typed = values.select("as_of", "entity", *plain, *READERS).select(*(c.split()[0] for c in HISTORY.split(", ")))
        _replace_reports(typed, list(reports), f"{out_dir}/price_history")
    return price_history(spark, out_dir)


def price_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts loaded so far, typed."""
    return read_or_empty(spark, f"{out_dir}/price_history", HISTORY).where("entity is not null").drop("run")


def unreadable_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows set aside so far, as text."""
    return read_or_empty(spark, f"{out_dir}/price_history_unreadable", TEXT_ROWS).where("entity is not null").drop("run")


def past_report_load(spark: SparkSession, root: str, reports: dict[datetime | str, str] | None = None, first_day: str = "2026-03-13",
                     last_day: str = "2026-03-20", out_dir: str | None = None, fmt: str = "csv", **params) -> DataFrame:
    """Past price alerts as one typed history, which outlives the product versions they were made from.

    ``reports`` maps run times to folders written by the alert export.  Without it, the reports of
    ``first_day`` to ``last_day`` are exported first, for all days that had an alert.
    """
    out_dir = out_dir or default_out_dir(spark, root)
    if reports is None:
        reports = {}
        for as_of, plan, *_ in missed_days(spark, root, first_day, last_day, out_dir, **params):
            if plan is not None and not (plan.brand_alerts().isEmpty() and plan.vendor_alerts().isEmpty()):
                reports[as_of] = f"{run_folder(out_dir, 'price_tables', as_of)}"
                write_alert_tables(plan, reports[as_of], fmt)
    times = [ts_lit(t) for t in reports]
    history = load_exports(spark, reports, out_dir, fmt)
    return history.where(F.col("as_of").isin(times) if times else F.lit(False))

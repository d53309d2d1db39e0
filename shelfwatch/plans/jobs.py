"""End-to-end report jobs: resolve versions, write sheets and messages, return a manifest.

Each job materializes its diff once as a dataset in its run folder (cutting
the lineage and letting all sheets reuse it), writes every sheet as its own
dataset, and merges its message(s) into the shared outbox.  Outputs are keyed
by report and run time, so a rerun for the same run time replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_ts, ts_lit
from ..operators import kpi
from ..operators.render import relabel
from ..sources.tables import literal_frame
from ..sources.sinks import (read_dataset, replace_message, sheet_path, source_key, upsert_outbox, work_dir, write_dataset,
                             write_sheets)
from .contact_center import ContactCenterReport
from .inventory_alert import InventoryAlert
from .messages import inventory_message, inventory_outbox, price_message, price_outbox
from .price_alert import PriceAlert


def default_out_dir(spark: SparkSession, root: str) -> str:
    """Report folder for one input folder, under the shared checkpoint folder."""
    return work_dir(spark, "shelfwatch", source_key(root), "reports")


def run_folder(out_dir: str, report: str, as_of, hourly: bool = False) -> str:
    ts = parse_ts(as_of)
    if hourly:
        ts = ts.replace(minute=0, second=0, microsecond=0)
    part = f".{ts.microsecond:06d}" if ts.microsecond else ""
    return f"{out_dir.rstrip('/')}/{report}/as_of={ts.strftime('%Y%m%dT%H%M%S')}{part}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    write_dataset(df, path)
    return read_dataset(df.sparkSession, path, df.schema)


def _run_alert(plan, folder: str, report: str, fmt: str) -> DataFrame:
    """Write an alert's sheets, reusing written intermediates, and return the manifest.

    The diff and the top-N lists are written once; the two alert sheets are
    written next and read back, so the drill-down and average sheets and the
    message filter on the written alert sets instead of recomputing them.
    """
    spark = plan.t.spark
    plan.use_diff(materialize(plan.diff, f"{folder}/_diff"))
    plan.use("top_brands", materialize(plan.top_brands(), f"{folder}/_top_brands"))
    plan.use("top_vendors", materialize(plan.top_vendors(), f"{folder}/_top_vendors"))
    alerts = {"Brand alerts": plan.brand_alerts(), "Vendor alerts": plan.vendor_alerts()}
    first = write_sheets(alerts, folder, report, fmt)
    plan.use("brand_alerts", read_dataset(spark, sheet_path(folder, report, "Brand alerts"),
                                          alerts["Brand alerts"].schema, fmt))
    plan.use("vendor_alerts", read_dataset(spark, sheet_path(folder, report, "Vendor alerts"),
                                           alerts["Vendor alerts"].schema, fmt))
    rest = {name: df for name, df in plan.sheets().items() if name not in alerts}
    return first.unionByName(write_sheets(rest, folder, report, fmt))


def price_alert_job(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet",
                    **params) -> DataFrame:
    """Run the daily price alert: six sheets, one gated message, a manifest of the sheets."""
    out_dir = out_dir or default_out_dir(spark, root)
    plan = PriceAlert.at(spark, root, **params)
    v = plan.versions  # fails clearly before anything is written
    folder = run_folder(out_dir, "price", plan.config.as_of)
    manifest = _run_alert(plan, folder, "price", fmt)
    message = price_message(plan, plan.brand_alerts(), plan.vendor_alerts())
    replace_message(message, f"{out_dir}/outbox", "price", ts_lit(plan.config.as_of))
    return manifest.select("sheet", "rows", F.lit(v.current).cast("long").alias("current_version"),
                           F.lit(v.previous).cast("long").alias("previous_version"))


def inventory_alert_job(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet",
                        **params) -> DataFrame:
    """Run the inventory alert: four detail and average sheets plus the two alert sets, one message."""
    out_dir = out_dir or default_out_dir(spark, root)
    plan = InventoryAlert.at(spark, root, **params)
    p, s = plan.product_versions, plan.shipping_versions
    folder = run_folder(out_dir, "inventory", plan.config.as_of)
    manifest = _run_alert(plan, folder, "inventory", fmt)
    message = inventory_message(plan, plan.brand_alerts(), plan.vendor_alerts())
    replace_message(message, f"{out_dir}/outbox", "inventory", ts_lit(plan.config.as_of))
    return manifest.select(
        "sheet", "rows",
        F.lit(p.current).cast("long").alias("product_current_version"),
        F.lit(p.previous).cast("long").alias("product_previous_version"),
        F.lit(s.current).cast("long").alias("shipping_current_version"),
        F.lit(s.previous).cast("long").alias("shipping_previous_version"))


def cc_report_job(spark: SparkSession, root: str, out_dir: str | None = None, **params) -> DataFrame:
    """Run the hourly contact-center report: two datasets, three messages, row counts per section."""
    out_dir = out_dir or default_out_dir(spark, root)
    report = ContactCenterReport.at(spark, root, **params)
    folder = run_folder(out_dir, "cc", report.config.as_of, hourly=True)
    report.use("sums", materialize(report.sums(), f"{folder}/_sums"))
    board = materialize(report.leaderboard_with_total(), f"{folder}/leaderboard")
    agents = materialize(report.agents_with_totals(), f"{folder}/teams")
    outbox = report.outbox(board, agents)
    # One message per region and clock hour: a later run in the hour replaces it.
    hour = parse_ts(report.config.as_of).replace(minute=0, second=0, microsecond=0)
    upsert_outbox(outbox.withColumn("as_of", ts_lit(hour)), f"{out_dir}/outbox")
    counts = (board.groupBy("site_region", "period").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("section", F.lit("leaderboard"))
              .unionByName(agents.groupBy("site_region", "period").agg(F.count(F.lit(1)).alias("rows"))
                           .withColumn("section", F.lit("teams"))))
    grid = literal_frame(
        spark,
        [(a, p, s, i) for i, (a, p, s) in enumerate(
            (a, p, s) for a in report.config.regions for p in kpi.PERIODS for s in ("leaderboard", "teams"))],
        "site_region string, period string, section string, _order int")
    out = grid.join(counts, on=["site_region", "period", "section"], how="left")
    return out.orderBy("_order").select(F.col("site_region").alias("audience"), "period", "section",
                                        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def report_sheet_export(spark: SparkSession, root: str, folder: str | None = None, report: str = "price",
                        sheets: dict[str, DataFrame] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write named sheets (default: the six price-alert sheets) and return the manifest."""
    folder = folder or work_dir(spark, "shelfwatch", source_key(root), "exports")
    sheets = sheets if sheets is not None else PriceAlert.at(spark, root).sheets()
    return write_sheets(sheets, folder, report, fmt)


#: Titles over the columns of the exported alert tables; the name column is called after its entity.
EXPORT_TITLES = {"domain": "Web shop", "top_flag": "Top seller", "id": "Catalog number", "total_mpn": "Parts compared",
                 "cost_up_count": "Parts with higher cost", "cost_up_share": "Share with higher cost",
                 "price_up_count": "Parts with higher price", "price_up_share": "Share with higher price",
                 "last_promo_end": "Last promotion ends"}


def titled_columns(columns: list[str], entity: str) -> dict[str, str]:
    """Field names of an exported alert table and the titles over them."""
    titles = {**EXPORT_TITLES, "name": entity.capitalize()}
    return {c: titles[c] for c in columns}


def write_alert_tables(plan: PriceAlert, folder: str, fmt: str = "csv") -> DataFrame:
    """Write a report's brand and vendor alerts under titles, and return the rows as they were written."""
    parts = []
    for entity, table in plan.export_tables().items():
        path = f"{folder.rstrip('/')}/{entity}"
        # One row per alerted brand or vendor: one file, in the order of the alert.
        titled = relabel(table, titled_columns(table.columns, entity)).coalesce(1)
        write_dataset(titled, path, fmt)
        back = read_dataset(plan.t.spark, path, titled.schema, fmt).toDF(*table.columns)
        parts.append(back.select(F.lit(entity).alias("entity"), *table.columns))
    return parts[0].unionByName(parts[1])


def price_alert_export(spark: SparkSession, root: str, folder: str | None = None, fmt: str = "csv", **params) -> DataFrame:
    """Write the brand and vendor alerts as tables for readers, and return their rows with the field names."""
    folder = folder or work_dir(spark, "shelfwatch", source_key(root), "exports", "price_tables")
    return write_alert_tables(PriceAlert.at(spark, root, **params), folder, fmt)


def outbox_upsert(spark: SparkSession, root: str, outbox_path: str | None = None, as_of: str | None = None,
                  alert_as_of: str | None = None, cc_as_of: str | None = None) -> DataFrame:
    """Merge the price, inventory and contact-center messages of one run into the outbox.

    ``as_of`` sets one run time for all three reports; otherwise each report
    uses ``alert_as_of`` / ``cc_as_of`` or its own default run time.
    """
    alert_as_of = alert_as_of or as_of
    cc_as_of = cc_as_of or as_of
    price_params = {"as_of": alert_as_of} if alert_as_of else {}
    cc_params = {"as_of": cc_as_of} if cc_as_of else {}
    price = PriceAlert.at(spark, root, **price_params)
    inv = InventoryAlert.at(spark, root, **price_params)
    cc = ContactCenterReport.at(spark, root, **cc_params)
    messages = (price_outbox(spark, root, **price_params).withColumn("as_of", ts_lit(price.config.as_of))
                .unionByName(inventory_outbox(spark, root, **price_params)
                             .withColumn("as_of", ts_lit(inv.config.as_of)))
                .unionByName(cc.outbox().withColumn("as_of", ts_lit(cc.config.as_of))))
    path = outbox_path or work_dir(spark, "shelfwatch", source_key(root), "outbox")
    return upsert_outbox(messages, path)

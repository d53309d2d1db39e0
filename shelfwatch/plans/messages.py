"""Alert messages: rendered summary tables, the send gate and the outbox rows.

A message is sent only when the brand or the vendor alert set has rows.  The
gate is part of the plan (a filter on the summed section row counts), so no
count is collected to decide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (cell_text, highlight_above, highlight_top, html_escape, pct_text, promo_text,
                              report_stamp)
from ..operators.render import ALERT_STYLE, html_tables, join_sections, string_array
from .inventory_alert import RATE_COLUMNS, InventoryAlert
from .price_alert import PriceAlert


def _flag_key(id_col: str):
    return F.struct(F.when(F.col("top_flag") == "Yes", F.lit(0)).otherwise(F.lit(1)), F.col(id_col))


def price_alert_table(alerts: DataFrame, entity: str, above: float = 4.99) -> DataFrame:
    """One HTML table of price alerts (``entity`` is ``'brand'`` or ``'vendor'``)."""
    id_col, name_col = ("manufacturer_id", "brand") if entity == "brand" else ("today_vendor_id", "vendor_name")
    noun = "Brand" if entity == "brand" else "Vendor"
    labels = ["Shop", "Top seller", f"{noun} no.", noun, "Parts in catalog", "Parts with higher cost",
              "Share with higher cost", "Parts with higher price", "Share with higher price", "Promotion ends"]
    cells = [
        cell_text("domain"), highlight_top(cell_text("top_flag")), cell_text(id_col), cell_text(name_col), cell_text("total_mpn"),
        cell_text("cost_up_count"), highlight_above(html_escape(pct_text("cost_up_share")), F.col("cost_up_share"), above),
        cell_text("price_up_count"),
        highlight_above(html_escape(pct_text("price_up_share")), F.col("price_up_share"), above),
        html_escape(promo_text("last_promo_end")),
    ]
    return html_tables(alerts, [], _flag_key(id_col), cells, labels)


def inventory_alert_table(alerts: DataFrame, entity: str, above: float = 4.99) -> DataFrame:
    """One HTML table of inventory alerts, rates as percent text, highlighted over ``above``."""
    id_col, name_col = ("manufacturer_id", "brand") if entity == "brand" else ("today_vendor_id", "vendor_name")
    noun = "Brand" if entity == "brand" else "Vendor"
    labels = ["Shop", "Top seller", f"{noun} no.", noun, "Parts in catalog", "Parts compared", "Restocked",
              "Sold out", "New cost", "New price", "New shipping cost", "New shipping price"]
    cells = [cell_text("domain"), highlight_top(cell_text("top_flag")), cell_text(id_col), cell_text(name_col), cell_text("total_mpn"),
             cell_text("mpn_changed")]
    cells += [highlight_above(html_escape(pct_text(r)), F.col(r), above) for r in RATE_COLUMNS]
    return html_tables(alerts, [], _flag_key(id_col), cells, labels)


def _sections(brand_table: DataFrame, vendor_table: DataFrame, titles: tuple[str, str]) -> DataFrame:
    b = brand_table.select(F.lit(0).alias("section_order"), F.lit(titles[0]).alias("title"), "rows", "table_html")
    v = vendor_table.select(F.lit(1).alias("section_order"), F.lit(titles[1]).alias("title"), "rows", "table_html")
    return b.unionByName(v)


def _outbox_row(bodies: DataFrame, report: str, subject: str, to, cc, attachment: str | None) -> DataFrame:
    gated = bodies.where(F.col("rows") > 0)
    return gated.select(
        F.lit(report).alias("report"), F.lit("all").alias("audience"), F.lit(subject).alias("subject"),
        string_array(to).alias("to_list"), string_array(cc).alias("cc_list"),
        F.lit(attachment).cast("string").alias("attachment_name"), "body")


def price_message(plan: PriceAlert, brand_alerts: DataFrame | None = None,
                  vendor_alerts: DataFrame | None = None) -> DataFrame:
    """Zero rows when both alert sets are empty, else the one price-alert message."""
    c = plan.config
    brand_alerts = brand_alerts if brand_alerts is not None else plan.brand_alerts()
    vendor_alerts = vendor_alerts if vendor_alerts is not None else plan.vendor_alerts()
    sections = _sections(price_alert_table(brand_alerts, "brand", c.alert_above),
                         price_alert_table(vendor_alerts, "vendor", c.alert_above),
                         ("Brands", "Vendors"))
    bodies = join_sections(sections, [], ALERT_STYLE,
                           "<p>These brands and vendors raised both cost and price on a notable part of their catalog. "
                           "A part counts from a rise of over 5%.</p>",
                           "<p>See the sheets of this report for the single parts in stock and for average changes.</p>")
    stamp = report_stamp(c.as_of)
    return _outbox_row(bodies, "price", f"Daily Price & Cost changes - {stamp}", c.recipients, (),
                       f"Price_Cost_Changes_{stamp}.xlsx")


def inventory_message(plan: InventoryAlert, brand_alerts: DataFrame | None = None,
                      vendor_alerts: DataFrame | None = None) -> DataFrame:
    """Zero rows when both alert sets are empty, else the one inventory-alert message."""
    c = plan.config
    brand_alerts = brand_alerts if brand_alerts is not None else plan.brand_alerts()
    vendor_alerts = vendor_alerts if vendor_alerts is not None else plan.vendor_alerts()
    sections = _sections(inventory_alert_table(brand_alerts, "brand"),
                         inventory_alert_table(vendor_alerts, "vendor"),
                         ("Brands", "Vendors"))
    bodies = join_sections(sections, [], ALERT_STYLE,
                           "<p>Stock, cost, price or shipping moved for a notable share of these brands' and vendors' parts "
                           "since the load before.</p>",
                           "<p>See the sheets of this report for each part that changed.</p>")
    stamp = report_stamp(c.as_of)
    return _outbox_row(bodies, "inventory", f"UPDATE TOP Change on data in product database - {stamp}",
                       c.to, c.cc, f"Update_Top_brands_and_vendors_by_product_table_{stamp}.xlsx")


# -- (spark, root) entry points ------------------------------------------------

def price_outbox(spark: SparkSession, root: str, **params) -> DataFrame:
    """The price-alert message, or no row when both alert sets are empty."""
    return price_message(PriceAlert.at(spark, root, **params))


def inventory_outbox(spark: SparkSession, root: str, **params) -> DataFrame:
    """The inventory-alert message, or no row when both alert sets are empty."""
    return inventory_message(InventoryAlert.at(spark, root, **params))


def report_gate(spark: SparkSession, root: str, price_params: dict | None = None,
                inventory_params: dict | None = None) -> DataFrame:
    """Per alert, the alert-set row counts and whether a message goes out."""
    price = PriceAlert.at(spark, root, **(price_params or {}))
    inv = InventoryAlert.at(spark, root, **(inventory_params or {}))

    def counts(report: str, brands: DataFrame, vendors: DataFrame) -> DataFrame:
        # One global aggregate over the union of both sets: always one row.
        marks = brands.select(F.lit(1).alias("b"), F.lit(0).alias("v")).unionByName(
            vendors.select(F.lit(0).alias("b"), F.lit(1).alias("v")))
        agg = marks.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("brand_rows"),
                        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("vendor_rows"))
        return agg.select(F.lit(report).alias("report"), "brand_rows", "vendor_rows",
                          ((F.col("brand_rows") > 0) | (F.col("vendor_rows") > 0)).alias("send"))

    return counts("price", price.brand_alerts(), price.vendor_alerts()).unionByName(
        counts("inventory", inv.brand_alerts(), inv.vendor_alerts()))


def alert_html_tables(spark: SparkSession, root: str, price_params: dict | None = None,
                      inventory_params: dict | None = None) -> DataFrame:
    """The four alert summary tables as styled HTML: ``(report, section, rows, html)``."""
    price = PriceAlert.at(spark, root, **(price_params or {}))
    inv = InventoryAlert.at(spark, root, **(inventory_params or {}))
    parts = [
        ("price", "brand", price_alert_table(price.brand_alerts(), "brand", price.config.alert_above)),
        ("price", "vendor", price_alert_table(price.vendor_alerts(), "vendor", price.config.alert_above)),
        ("inventory", "brand", inventory_alert_table(inv.brand_alerts(), "brand")),
        ("inventory", "vendor", inventory_alert_table(inv.vendor_alerts(), "vendor")),
    ]
    out = None
    for report, section, table in parts:
        framed = table.select(F.lit(report).alias("report"), F.lit(section).alias("section"), "rows",
                              F.concat(F.lit(ALERT_STYLE), F.col("table_html")).alias("html"))
        out = framed if out is None else out.unionByName(framed)
    return out

"""Monthly comparison of the sales feed, the contact-center KPIs and the catalog stock.

One row per calendar month found in any source: orders, lines and revenue
from the sales lines (each line once), orders, interactions and revenue from
contact-center activity (each activity once), the share of sales orders the
contact center booked, and the stock of the last product version committed in
that month.  Each source is reduced to one row per month by a grouped
aggregate before the three small monthly tables are joined.  Replayed rows
are exact copies of their first arrival, so whole-row deduplication counts
each line and activity once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import share_pct
from ..functions.text import utc_date
from ..sources.tables import Tables


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Orders, lines, revenue, returns and brands sold per order month, each line once."""
    lines = sales.select("line_id", "order_no", "order_date", "brand", "gross_revenue", "order_type").distinct()
    return lines.groupBy(F.trunc("order_date", "month").alias("period")).agg(
        F.count_distinct(F.when(F.col("order_type") == "Sale", F.col("order_no"))).alias("sales_orders"),
        F.count(F.lit(1)).alias("sales_lines"),
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(28,2)").alias("sales_gross"),
        F.coalesce(F.sum(F.when(F.col("order_type") == "Return", F.col("gross_revenue"))), F.lit(0))
        .cast("decimal(28,2)").alias("return_gross"),
        F.count_distinct("brand").alias("brands_sold"))


def monthly_activity(activity: DataFrame) -> DataFrame:
    """Contact-center orders, interactions and revenue per event month, each activity once."""
    rows = activity.select("activity_id", "ts", "orders", "interactions", "gross_revenue").distinct()
    return rows.groupBy(F.trunc(utc_date("ts"), "month").alias("period")).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("cc_orders"),
        F.coalesce(F.sum("interactions"), F.lit(0)).cast("long").alias("cc_interactions"),
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(28,2)").alias("cc_gross"))


def month_end_stock(commits: DataFrame, products: DataFrame) -> DataFrame:
    """Units on hand and sellable products of the last product version committed in each month."""
    last = (commits.where(F.col("table_name") == "product").coalesce(1)
            .groupBy(F.trunc(utc_date("committed_at"), "month").alias("period"))
            .agg(F.max_by("version", F.struct("committed_at", "version")).alias("month_end_version")))
    # At most one version a month is read and summed.
    wanted = F.broadcast(last.select(F.col("month_end_version").alias("version")).distinct())
    stock = products.join(wanted, on="version", how="left_semi").groupBy("version").agg(
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("long").alias("units_on_hand"),
        F.count_if(F.col("forsale").isNotNull() & (F.col("forsale") != "no")).alias("sellable_products"))
    return last.join(stock, last["month_end_version"] == stock["version"], "left").drop("version")


def sales_metrics_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One row per month: sales, contact-center KPIs, their order share and month-end stock."""
    t = Tables(spark, root)
    sales, cc = monthly_sales(t.sales), monthly_activity(t.activity)
    stock = month_end_stock(t.commits, t.products)
    joined = sales.join(cc, on="period", how="full_outer").join(stock, on="period", how="full_outer")
    return joined.select(
        "period", "sales_orders", "sales_lines", "sales_gross", "return_gross", "brands_sold", "cc_orders",
        "cc_interactions", "cc_gross", share_pct(F.col("cc_orders"), F.col("sales_orders")).alias("cc_order_share"),
        "month_end_version", "units_on_hand", "sellable_products").orderBy("period")

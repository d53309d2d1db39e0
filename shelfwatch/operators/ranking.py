"""Trailing sales, revenue per catalog entity, and the top-N labels of the alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import parse_ts

SALES_COLUMNS = ["line_id", "order_no", "order_date", "brand", "vendor", "mpn", "gross_revenue",
                 "order_type", "loaded_at"]


def trailing_sales(sales: DataFrame, as_of: str | datetime, days: int = 30,
                   order_type: str = "Sale", columns: list[str] | None = None) -> DataFrame:
    """Lines of one order type dated on or after ``date(as_of) - days``; no upper bound.

    The filters are literals, so they reach the Parquet scan.  A line that
    arrived twice carries the same values both times, so removing exact
    copies counts it once; keyed on whole rows the deduplication is a hash
    aggregate with map-side combining.  ``columns`` narrows the result (it
    must include ``line_id``) so that only those columns are shuffled.
    """
    start = F.lit((parse_ts(as_of).date() - timedelta(days=int(days))).isoformat()).cast("date")
    kept = sales.where((F.col("order_type") == F.lit(order_type)) & (F.col("order_date") >= start))
    return kept.select(*(columns or SALES_COLUMNS)).distinct()


def daily_sales(trailing: DataFrame, name_col: str) -> DataFrame:
    """One line per day, order type and ``name_col`` with the sum of its lines, under the smallest of their ids."""
    return trailing.groupBy("order_date", "order_type", name_col).agg(
        F.min("line_id").alias("line_id"), F.sum("gross_revenue").alias("gross_revenue"))


BRAND_LINE_COLUMNS = ["line_id", "brand", "gross_revenue"]
VENDOR_LINE_COLUMNS = ["line_id", "vendor", "gross_revenue"]


def revenue_by_brand_name(trailing: DataFrame, brands: DataFrame) -> DataFrame:
    """Gross revenue per brand text, mapped to brand ids by exact name.

    Revenue is summed per name first (a partial aggregate, so a hot brand is
    combined map-side), then the few name rows are matched to the brand
    lookup; a name held by two ids appears under each, an unknown name keeps
    a NULL id.
    """
    per_name = trailing.groupBy("brand").agg(F.sum("gross_revenue").alias("gross"))
    ids = brands.select(F.col("manufacturer_id"), F.col("manufacturer").alias("_name"))
    joined = per_name.join(ids, per_name["brand"] == ids["_name"], "left")
    return joined.select("manufacturer_id", "brand", "gross")


def revenue_by_vendor_name(trailing: DataFrame, vendors: DataFrame) -> DataFrame:
    """Gross revenue per vendor sales name, mapped to vendor ids through the sales names."""
    per_name = trailing.groupBy("vendor").agg(F.sum("gross_revenue").alias("gross"))
    ids = vendors.where(F.col("sales_name").isNotNull()).select(
        "vendor_id", F.col("sales_name").alias("_name")).distinct()
    joined = per_name.join(ids, per_name["vendor"] == ids["_name"], "left")
    return joined.select("vendor_id", "vendor", "gross")


def top_by_revenue(revenue: DataFrame, id_col: str, name_col: str, n: int) -> DataFrame:
    """The ``n`` highest-grossing rows, ranked 1..n.

    Order: gross descending (NULL last), then name, then id (NULLs last).  The
    limit runs as a per-task top-k followed by one merge of ``n`` rows per task.
    """
    order = [F.col("gross").desc_nulls_last(), F.col(name_col).asc_nulls_last(),
             F.col(id_col).asc_nulls_last()]
    top = revenue.orderBy(*order).limit(int(n))
    # Ranks are assigned over at most n rows, after the limit.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), id_col, name_col, "gross")


def flag_top(df: DataFrame, key: str, top: DataFrame, top_key: str, flag: str = "top_flag") -> DataFrame:
    """Label rows ``'Yes'`` when ``key`` is among the non-NULL ids of ``top``, else ``'No'``.

    The top set holds at most N rows by construction, so it is broadcast.
    """
    ids = top.where(F.col(top_key).isNotNull()).select(F.col(top_key).alias("_top_id")).distinct()
    joined = df.join(F.broadcast(ids), df[key] == F.col("_top_id"), "left")
    return joined.withColumn(flag, F.when(F.col("_top_id").isNotNull(), F.lit("Yes")).otherwise(F.lit("No"))
                             ).drop("_top_id")


def unmapped_names(trailing: DataFrame, brands: DataFrame, vendors: DataFrame) -> DataFrame:
    """Brand and vendor texts in trailing sales that match no catalog entity.

    Lines and revenue are aggregated per name first; only the name rows meet
    the lookups.
    """
    def per_name(col: str) -> DataFrame:
        return trailing.groupBy(F.col(col).alias("name")).agg(
            F.count_distinct("line_id").alias("lines"), F.sum("gross_revenue").alias("gross"))

    brand_texts = brands.select(F.col("manufacturer").alias("_known"))
    vendor_texts = vendors.where(F.col("sales_name").isNotNull()).select(F.col("sales_name").alias("_known"))
    b = per_name("brand")
    v = per_name("vendor")
    b = b.join(brand_texts, b["name"] == brand_texts["_known"], "left_anti")
    v = v.join(vendor_texts, v["name"] == vendor_texts["_known"], "left_anti")
    return (b.select(F.lit("brand").alias("kind"), "name", "lines", "gross")
            .unionByName(v.select(F.lit("vendor").alias("kind"), "name", "lines", "gross")))

"""Catalog, commit-log and sales building blocks exposed as queries.

These are the inputs of the alerts, each usable on its own: commit ranking and
baselines, snapshots, catalog sizes, shop part lists, trailing revenue and the
top-N labels, and promotions per brand or vendor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import history
from ..operators.ranking import (BRAND_LINE_COLUMNS, VENDOR_LINE_COLUMNS,
                                 revenue_by_brand_name as _revenue_by_brand_name,
                                 revenue_by_vendor_name as _revenue_by_vendor_name,
                                 top_by_revenue, trailing_sales as _trailing_sales, unmapped_names)
from ..operators.scope import DEFAULT_DOMAIN, domain_parts as _domain_parts, misspelled_parts
from ..sources import versions as ver
from ..sources.sinks import source_key, work_dir
from ..sources.tables import Tables
from . import defaults


def _current(t: Tables, table_name: str, operation: str) -> int:
    """The newest committed version of a table (rank 0 of its operation)."""
    base = ver.baseline_by_gap(t.commits, {table_name: operation})
    row = base.select("current_version").first()
    if row is None or row[0] is None:
        raise ver.InsufficientHistory(f"table {table_name!r} has no {operation} commit")
    return int(row[0])


def recent_commits(spark: SparkSession, root: str, operation: str = ver.DEFAULT_OPERATION,
                   n: int = 20) -> DataFrame:
    """The newest n commits of one operation per table, ranked from 0."""
    return ver.recent_commits(Tables(spark, root).commits, operation, n)


def baseline_by_lookback(spark: SparkSession, root: str, **params) -> DataFrame:
    """Current version and the version about a day older, per table."""
    return ver.baseline_by_lookback(Tables(spark, root).commits, **params)


def baseline_by_gap(spark: SparkSession, root: str, **params) -> DataFrame:
    """Current version and the previous load (skipping one under an hour older), per table."""
    return ver.baseline_by_gap(Tables(spark, root).commits, **params)


def snapshot_at_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """One version of the product table (default: the newest merged version)."""
    t = Tables(spark, root)
    v = version if version is not None else _current(t, "product", ver.GAP_OPERATIONS["product"])
    return ver.snapshot_at_version(t.products, v)


def sellable_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The sellable rows of one product version with the twelve compared columns."""
    return cat.sellable(snapshot_at_version(spark, root, version))


def zone_shipping_rates(spark: SparkSession, root: str, version: int | None = None, zone: int = 1) -> DataFrame:
    """Rates of one shipping version and zone (default: the newest replaced version)."""
    t = Tables(spark, root)
    v = version if version is not None else _current(t, "shipping", ver.GAP_OPERATIONS["shipping"])
    return cat.zone_rates(ver.snapshot_at_version(t.shipping, v), zone)


def live_catalog(t: Tables) -> DataFrame:
    """The newest version present in the product table, every row."""
    return ver.snapshot_at_version(t.products, ver.newest_version(t.products))


def catalog_size_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Distinct part numbers per brand in the live catalog, sellable or not."""
    t = Tables(spark, root)
    return cat.catalog_size_by_brand(live_catalog(t), t.brands)


def catalog_size_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Distinct part numbers per current vendor in the live catalog, sellable or not."""
    t = Tables(spark, root)
    return cat.catalog_size_by_vendor(live_catalog(t), t.vendors)


def approx_catalog_size_by_brand(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct part numbers per brand in the live catalog."""
    return cat.approx_catalog_size(live_catalog(Tables(spark, root)), "manufacturer_id", rsd)


def domain_parts(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Brand and part-number pairs sold on one shop, through the fitment bridge."""
    t = Tables(spark, root)
    return _domain_parts(t.fitments, t.vehicle_domains, domain)


def trailing_sales(spark: SparkSession, root: str, as_of: str = defaults.ALERT_AS_OF, days: int = 30,
                   order_type: str = "Sale") -> DataFrame:
    """Sales lines of one order type dated on or after the run date minus ``days``."""
    return _trailing_sales(Tables(spark, root).sales, as_of, days, order_type)


def revenue_by_brand_name(spark: SparkSession, root: str, as_of: str = defaults.ALERT_AS_OF, days: int = 30,
                          order_type: str = "Sale") -> DataFrame:
    """Trailing revenue per brand name, mapped to brand ids by exact name."""
    t = Tables(spark, root)
    return _revenue_by_brand_name(_trailing_sales(t.sales, as_of, days, order_type, BRAND_LINE_COLUMNS), t.brands)


def revenue_by_vendor_name(spark: SparkSession, root: str, as_of: str = defaults.ALERT_AS_OF, days: int = 30,
                           order_type: str = "Sale") -> DataFrame:
    """Trailing revenue per vendor sales name, mapped to vendor ids."""
    t = Tables(spark, root)
    return _revenue_by_vendor_name(_trailing_sales(t.sales, as_of, days, order_type, VENDOR_LINE_COLUMNS),
                                   t.vendors)


def top_brands_by_revenue(spark: SparkSession, root: str, n: int = 20, order_type: str = "Sale",
                          as_of: str = defaults.ALERT_AS_OF, days: int = 30) -> DataFrame:
    """The n brand names with the highest trailing revenue, ranked."""
    revenue = revenue_by_brand_name(spark, root, as_of, days, order_type)
    return top_by_revenue(revenue, "manufacturer_id", "brand", n)


def top_vendors_by_revenue(spark: SparkSession, root: str, n: int = 20, order_type: str = "Sale",
                           as_of: str = defaults.ALERT_AS_OF, days: int = 30) -> DataFrame:
    """The n vendor sales names with the highest trailing revenue, ranked."""
    revenue = revenue_by_vendor_name(spark, root, as_of, days, order_type)
    return top_by_revenue(revenue, "vendor_id", "vendor", n)


def approx_top_brands_by_revenue(spark: SparkSession, root: str, n: int = 20, order_type: str = "Sale",
                                 as_of: str = defaults.ALERT_AS_OF, days: int = 30) -> DataFrame:
    """Top-N brand names by trailing revenue summed in floating point.

    Summing doubles keeps the aggregation buffer a primitive (a wide decimal
    sum needs arbitrary-precision arithmetic per row); the per-name partial
    aggregate already bounds the shuffle to one row per task and name.  The
    estimate is within floating-point rounding of the exact revenue.
    """
    t = Tables(spark, root)
    trailing = _trailing_sales(t.sales, as_of, days, order_type, BRAND_LINE_COLUMNS)
    per_name = trailing.groupBy("brand").agg(F.sum(F.col("gross_revenue").cast("double")).alias("gross"))
    ids = t.brands.select("manufacturer_id", F.col("manufacturer").alias("_name"))
    named = per_name.join(ids, per_name["brand"] == ids["_name"], "left").select("manufacturer_id", "brand", "gross")
    top = top_by_revenue(named, "manufacturer_id", "brand", n)
    return top.select("manufacturer_id", "brand", F.col("gross").alias("est_gross"))


def unmapped_sales_names(spark: SparkSession, root: str, as_of: str = defaults.ALERT_AS_OF, days: int = 30,
                         order_type: str = "Sale") -> DataFrame:
    """Brand and vendor names in trailing sales that match no catalog entity."""
    t = Tables(spark, root)
    lines = _trailing_sales(t.sales, as_of, days, order_type, ["line_id", "brand", "vendor", "gross_revenue"])
    return unmapped_names(lines, t.brands, t.vendors)


def promo_entities(spark: SparkSession, root: str) -> DataFrame:
    """Each promotion with the brand and current vendor of its live product."""
    t = Tables(spark, root)
    return cat.promo_entities(t.promotions, live_catalog(t), t.brands, t.vendors)


def brand_last_promo_end(spark: SparkSession, root: str) -> DataFrame:
    """Latest promotion end per brand, future ends included."""
    return cat.last_promo_end(promo_entities(spark, root), "manufacturer_id", "brand") \
        .select("manufacturer_id", "brand", "last_promo_end")


def vendor_last_promo_end(spark: SparkSession, root: str) -> DataFrame:
    """Latest promotion end per current vendor, future ends included."""
    return cat.last_promo_end(promo_entities(spark, root), "today_vendor_id", "vendor_name") \
        .select("today_vendor_id", "vendor_name", "last_promo_end")


def product_change_history(spark: SparkSession, root: str) -> DataFrame:
    """When each product's vendor, stock, cost, price or sale status changed, over all versions of the catalog."""
    t = Tables(spark, root)
    return history.change_history(t.products, t.commits)


def catalog_size_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Estimated part numbers per brand in every version and ever listed up to it; only new versions are read."""
    store = store or work_dir(spark, "shelfwatch", source_key(root), "size_sketches")
    return history.catalog_sizes(history.store_size_sketches(Tables(spark, root).products, store))


def misspelled_shop_parts(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Sellable parts that a shop lists under another spelling, so that its alerts leave them out."""
    t = Tables(spark, root)
    live = cat.sellable(ver.snapshot_at_version(t.products, ver.newest_version(t.products)))
    rows = misspelled_parts(live, _domain_parts(t.fitments, t.vehicle_domains, domain))
    return rows.join(t.brands.withColumnRenamed("manufacturer", "brand"), "manufacturer_id", "left").select("domain", "manufacturer_id", "brand", "mpn", "sku")

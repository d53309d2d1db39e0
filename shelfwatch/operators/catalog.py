"""Catalog-side operators: sellable snapshots, shipping rates, names, sizes, promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The twelve product columns the alerts compare.
PRODUCT_COLUMNS = [
    "id", "manufacturer_id", "mpn", "ptype_id", "ptype_group_id", "original_vendor_id",
    "original_price", "original_cost", "today_vendor_id", "total_quantity", "today_cost",
    "today_price",
]
SHIPPING_COLUMNS = ["vendor_id", "product_id", "shipping_price", "shipping_cost", "shipping_zone_id"]


def sellable(snapshot: DataFrame) -> DataFrame:
    """Rows whose ``forsale`` is set and is not exactly ``'no'``; the twelve compared columns.

    The comparison is exact, so ``'NO'`` and ``'Yes'`` stay and NULL goes.
    """
    return snapshot.where(F.col("forsale").isNotNull() & (F.col("forsale") != "no")).select(*PRODUCT_COLUMNS)


def zone_rates(shipping_snapshot: DataFrame, zone: int = 1) -> DataFrame:
    """Shipping rates of one zone, repeated rows kept."""
    return shipping_snapshot.where(F.col("shipping_zone_id") == F.lit(int(zone))).select(*SHIPPING_COLUMNS)


def with_shipping(products: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the rate of each product's current vendor; no rate (or a NULL one) reads 0.

    Several matching rates multiply the product row, as a relational join does.
    """
    r = rates.select(F.col("product_id").alias("_pid"), F.col("vendor_id").alias("_vid"),
                     "shipping_price", "shipping_cost")
    joined = products.join(
        r, (products["id"] == r["_pid"]) & (products["today_vendor_id"] == r["_vid"]), "left")
    return joined.select(
        *[products[c] for c in PRODUCT_COLUMNS],
        F.coalesce(F.col("shipping_price"), F.lit(0.0)).alias("shipping_price"),
        F.coalesce(F.col("shipping_cost"), F.lit(0.0)).alias("shipping_cost"))


def brand_names(brands: DataFrame) -> DataFrame:
    """``(manufacturer_id, brand)``; brand ids are unique in the lookup."""
    return brands.select("manufacturer_id", F.col("manufacturer").alias("brand"))


def vendor_names(vendors: DataFrame) -> DataFrame:
    """One ``(vendor_id, vendor_name)`` per vendor, whatever its number of sales names."""
    return vendors.groupBy("vendor_id").agg(F.max("vendor_name").alias("vendor_name"))


def group_names(groups: DataFrame) -> DataFrame:
    """``(ptype_group_id, group_name)``."""
    return groups.select(F.col("id").alias("ptype_group_id"), F.col("name").alias("group_name"))


def with_brand(df: DataFrame, brands: DataFrame, key: str = "manufacturer_id") -> DataFrame:
    b = brand_names(brands).withColumnRenamed("manufacturer_id", "_bid")
    return df.join(b, df[key] == b["_bid"], "left").drop("_bid")


def with_vendor(df: DataFrame, vendors: DataFrame, key: str = "today_vendor_id") -> DataFrame:
    v = vendor_names(vendors).withColumnRenamed("vendor_id", "_vid")
    return df.join(v, df[key] == v["_vid"], "left").drop("_vid")


def with_group(df: DataFrame, groups: DataFrame, key: str = "ptype_group_id") -> DataFrame:
    g = group_names(groups).withColumnRenamed("ptype_group_id", "_gid")
    return df.join(g, df[key] == g["_gid"], "left").drop("_gid")


def with_names(df: DataFrame, brands: DataFrame, vendors: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach brand, vendor and category names (left joins on small lookups)."""
    return with_group(with_vendor(with_brand(df, brands), vendors), groups)


def catalog_size(live: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL part numbers per ``key`` of the live catalog (NULL key is a group)."""
    return live.groupBy(key).agg(F.count_distinct("mpn").alias("total_mpn"))


def catalog_size_by_brand(live: DataFrame, brands: DataFrame) -> DataFrame:
    sizes = catalog_size(live, "manufacturer_id")
    return with_brand(sizes, brands).select("manufacturer_id", "brand", "total_mpn")


def catalog_size_by_vendor(live: DataFrame, vendors: DataFrame) -> DataFrame:
    sizes = catalog_size(live, "today_vendor_id")
    return with_vendor(sizes, vendors).select("today_vendor_id", "vendor_name", "total_mpn")


def approx_catalog_size(live: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct part numbers per ``key``.

    Each task keeps one fixed-size sketch per key, so the shuffle carries
    sketches instead of every distinct part number.
    """
    return live.groupBy(key).agg(
        F.approx_count_distinct("mpn", rsd).cast("double").alias("est_mpn"))


def promo_entities(promotions: DataFrame, live: DataFrame, brands: DataFrame,
                   vendors: DataFrame) -> DataFrame:
    """Each promotion with the brand and current vendor of its live product.

    Repeated live rows with the same brand and vendor count once; a promotion of
    a product that is not live keeps NULL brand and vendor.
    """
    owners = live.select(F.col("id").alias("_pid"), "manufacturer_id", "today_vendor_id").distinct()
    linked = promotions.join(owners, promotions["product_id"] == owners["_pid"], "left")
    named = with_vendor(with_brand(linked, brands), vendors)
    return named.select("promo_id", "product_id", "manufacturer_id", "brand", "today_vendor_id",
                        "vendor_name", "start_date", "end_date")


def last_promo_end(entities: DataFrame, key: str, name: str) -> DataFrame:
    """Greatest promotion end per ``key`` (future ends and the sentinel are values)."""
    return entities.groupBy(key).agg(F.max(name).alias(name), F.max("end_date").alias("last_promo_end"))

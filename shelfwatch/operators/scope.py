"""Restricting a diff to the parts sold on one web shop."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DOMAIN = "www.gearline.example"


def domain_parts(fitments: DataFrame, vehicle_domains: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Distinct ``(manufacturer_id, mpn)`` of parts that fit a vehicle listed on ``domain``.

    Host and part-number matching are exact.  Two semi joins replace the
    fan-out join plus deduplication: the vehicle list of one shop is a small
    filtered lookup, and the part pairs are deduplicated with a partial
    (map-side) aggregate.
    """
    vehicles = vehicle_domains.where(F.col("domain") == F.lit(domain)).select(
        F.col("catalog_vehicle_id").alias("vehicle_id"))
    fitting = fitments.join(vehicles, on="vehicle_id", how="left_semi")
    return (fitting.select("manufacturer_id", F.col("sku").alias("mpn")).distinct()
            .withColumn("domain", F.lit(domain)))


def plain_part_number(mpn: Column | str) -> Column:
    """A part number without blanks at its ends and with A-Z as a-z; all else stays, inner blanks included."""
    return F.translate(F.trim(mpn), string.ascii_uppercase, string.ascii_lowercase)


def misspelled_parts(parts: DataFrame, listed: DataFrame) -> DataFrame:
    """Parts that a shop doesn't list as ``mpn``, with each spelling ``sku`` that it lists them under.

    ``parts`` and ``listed`` (see :func:`domain_parts`) have ``manufacturer_id`` and ``mpn``.
    """
    missing = parts.select("manufacturer_id", "mpn").dropna().distinct().join(listed, ["manufacturer_id", "mpn"], "left_anti")
    spelled = listed.select("domain", "manufacturer_id", F.col("mpn").alias("sku"), plain_part_number("mpn").alias("_plain"))
    return missing.withColumn("_plain", plain_part_number("mpn")).join(spelled, ["manufacturer_id", "_plain"]).select("domain", "manufacturer_id", "mpn", "sku")


def scope_to_domain(diff: DataFrame, parts: DataFrame, domain: str = DEFAULT_DOMAIN,
                    spread_by: list[str] | None = None) -> DataFrame:
    """Diff rows whose ``(manufacturer_id, mpn)`` is sold on ``domain``, identical rows collapsed.

    With ``spread_by``, the kept rows are dealt by these columns over all shuffle partitions before they are
    collapsed.  Narrow rows compress so well that partitions merged by their stored size hold too many of them
    for one task's memory.
    """
    keyset = parts.select("manufacturer_id", "mpn")
    kept = diff.join(keyset, on=["manufacturer_id", "mpn"], how="left_semi")
    if spread_by:
        kept = kept.repartition(int(diff.sparkSession.conf.get("spark.sql.shuffle.partitions")), *spread_by)
    return kept.select(*diff.columns, F.lit(domain).alias("domain")).distinct()

"""Alert history: brand shares for every consecutive pair of product merges.

All pairs are diffed in one job: the pair list (one row per merge) is joined
to the snapshot table on each side, and the diff joins on the pair as well as
on the product key.  Every version takes part in at most two pairs, so the job
reads the history about twice instead of once per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators.diff import COST, PRICE, QUANTITY_LEVEL, snapshot_diff
from ..operators.scope import DEFAULT_DOMAIN, domain_parts, scope_to_domain
from ..operators.summaries import both_shares_above, increase_counts, with_shares
from ..sources.tables import Tables

PAIR_KEYS = ["current_version", "previous_version"]


def merge_pairs(commits: DataFrame, table_name: str = "product", operation: str = "MERGE") -> DataFrame:
    """Each merge with the immediately older merge of the same table (ties by version)."""
    w = Window.partitionBy("table_name").orderBy("committed_at", "version")
    # One row per commit: paired in a single task, without a shuffle.
    merges = commits.where((F.col("table_name") == table_name) & (F.col("operation") == operation)) \
        .select("table_name", "version", "committed_at").coalesce(1).distinct()
    return merges.select(F.col("version").alias("current_version"),
                         F.lag("version").over(w).alias("previous_version")) \
        .where(F.col("previous_version").isNotNull())


def _sellable_versions(products: DataFrame) -> DataFrame:
    return products.where(F.col("forsale").isNotNull() & (F.col("forsale") != "no")) \
        .select("version", *cat.PRODUCT_COLUMNS)


def _counted_rows(diff: DataFrame, above: float) -> DataFrame:
    """The diff as the shares count it: of rows that didn't rise only the part number is kept, so that they collapse."""
    rose = (F.col("cost_pct") > F.lit(above)) | (F.col("price_pct") > F.lit(above))
    keys = [*PAIR_KEYS, "manufacturer_id", "brand", "mpn"]
    rest = [c for c in diff.columns if c not in (*keys, "cost_pct", "price_pct", "cost_mark", "price_mark")]
    return diff.select(*keys, *(F.when(rose, F.col(c)).alias(c) for c in ("cost_pct", "price_pct")),
                       F.when(rose, F.struct(*rest)).alias("risen"))


def brand_share_history(t: Tables, domain: str = DEFAULT_DOMAIN, count_above: float = 5.0,
                        alert_above: float = 4.99) -> DataFrame:
    """Brand rise shares of every consecutive merge pair, all pairs diffed in one plan."""
    pairs = merge_pairs(t.commits)
    sellable = _sellable_versions(t.products)
    cur = sellable.join(pairs.select("current_version", "previous_version"),
                        sellable["version"] == F.col("current_version"))
    prev = sellable.join(pairs.select(F.col("current_version").alias("_c"), F.col("previous_version").alias("_p")),
                         sellable["version"] == F.col("_p")) \
        .withColumnRenamed("_c", "current_version").withColumnRenamed("_p", "previous_version")
    diff = snapshot_diff(cur, prev, [QUANTITY_LEVEL, COST, PRICE], pair_keys=PAIR_KEYS)
    named = cat.with_brand(diff, t.brands)
    scoped = scope_to_domain(_counted_rows(named, count_above), domain_parts(t.fitments, t.vehicle_domains, domain), domain,
                             spread_by=["current_version", "manufacturer_id", "mpn"])
    shares = with_shares(increase_counts(scoped, [*PAIR_KEYS, "domain", "manufacturer_id", "brand"], count_above))
    return shares.select(*PAIR_KEYS, "domain", "manufacturer_id", "brand", "total_mpn", "cost_up_share",
                         "price_up_share", both_shares_above(alert_above).alias("alerted"))


def price_alert_backfill(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Brand cost and price shares for every consecutive pair of product merges."""
    return brand_share_history(Tables(spark, root), domain).orderBy("current_version", "manufacturer_id")


def brand_alert_history(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Per brand: pairs seen, pairs alerted, and the first and last alerting version."""
    h = brand_share_history(Tables(spark, root), domain)
    alerted_version = F.when(F.col("alerted"), F.col("current_version"))
    return h.groupBy("manufacturer_id").agg(
        F.max("brand").alias("brand"), F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("alerted")).alias("alerts"),
        F.min(alerted_version).alias("first_alert_version"),
        F.max(alerted_version).alias("last_alert_version")).orderBy("manufacturer_id")

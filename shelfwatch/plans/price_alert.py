"""Daily price and cost alert.

Compares the product table with its version of about a day earlier, scopes the
diff to one web shop and reports the brands and vendors where more than 4.99%
of parts rose over 5% in cost *and* in price.  The part-level sheets and the
mean changes read the whole (unscoped) diff.

Asymmetries kept on purpose:

- Brand shares divide by distinct part numbers in the scoped diff; vendor
  shares divide by the vendor's whole live catalog.
- Rows count when a change is over 5.00; detail sheets list changes over 4.99.
- Brand drill-downs cover every in-shop brand; vendor drill-downs only alerted
  vendors.
- Top-20 membership is a label and sort key, never a filter.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import pct_text, plain_text, promo_text
from ..operators import catalog as cat
from ..operators.diff import COST, DIFF_KEYS, PRICE, PRICE_METRICS, snapshot_diff, unmatched_rows
from ..operators.ranking import (BRAND_LINE_COLUMNS, VENDOR_LINE_COLUMNS, flag_top, revenue_by_brand_name,
                                 revenue_by_vendor_name, top_by_revenue, trailing_sales)
from ..operators.scope import DEFAULT_DOMAIN, domain_parts, scope_to_domain
from ..operators.summaries import (alert_order, any_mean_above, average_changes,
                                   both_shares_above, increase_counts, with_shares)
from ..sources.sinks import bucketed_table, source_key
from ..sources.tables import Tables
from ..sources.versions import (VersionPair, baseline_by_lookback, newest_version, snapshot_at_version,
                                versions_or_baseline)
from . import defaults
from .common import DETAIL_TIEBREAK, PlanSteps, plan_step

PRICE_CHANGES_COLUMNS = [
    "id", "manufacturer_id", "brand", "mpn", "ptype_id", "ptype_group_id", "group_name",
    "today_vendor_id", "vendor_name", "current_quantity", "previous_quantity", "current_cost",
    "previous_cost", "cost_pct", "cost_mark", "current_price", "previous_price", "price_pct",
    "price_mark",
]
SHARE_COLUMNS = ["total_mpn", "cost_up_count", "cost_up_share", "price_up_count", "price_up_share",
                 "last_promo_end"]
DETAIL_TAIL = ["mpn", "ptype_id", "ptype_group_id", "group_name"]
DETAIL_VALUES = ["current_quantity", "current_cost", "previous_cost", "cost_pct", "current_price",
                 "previous_price", "price_pct"]

CATEGORY_DETAIL_COLUMNS = ["ptype_group_id", "group_name", "manufacturer_id", "brand", "mpn", "ptype_id", "today_vendor_id",
                           "vendor_name", *DETAIL_VALUES]


@dataclass(frozen=True)
class PriceAlertConfig:
    as_of: str = defaults.ALERT_AS_OF
    domain: str = DEFAULT_DOMAIN
    top_n: int = 20
    order_type: str = "Sale"
    days: int = 30
    operation: str = "MERGE"
    commit_cap: int = 20
    lookback_s: int = 86400
    settle_s: int = 900
    count_above: float = 5.0       # a part counts when its change is over this
    alert_above: float = 4.99      # shares, listings and means over this alert
    current_version: int | None = None
    previous_version: int | None = None
    recipients: tuple = field(default=defaults.PRICE_RECIPIENTS)
    snapshot_buckets: int | None = None  # store compared snapshots in this many buckets of the diff key


class PriceAlert(PlanSteps):
    """All sheets of one price-alert run, sharing one diff definition."""

    def __init__(self, tables: Tables, config: PriceAlertConfig | None = None):
        self.t = tables
        self.config = config or PriceAlertConfig()
        self._init_steps()

    @classmethod
    def at(cls, spark: SparkSession, root: str, **params) -> "PriceAlert":
        return cls(Tables(spark, root), replace(PriceAlertConfig(), **params))

    # -- versions ---------------------------------------------------------
    def baselines(self) -> DataFrame:
        c = self.config
        return baseline_by_lookback(self.t.commits, c.operation, c.commit_cap, c.lookback_s, c.settle_s)

    @cached_property
    def versions(self) -> VersionPair:
        """The compared versions; what the parameters leave open comes from the baseline."""
        return versions_or_baseline("product", self.config.current_version, self.config.previous_version, self.baselines)

    @cached_property
    def live(self) -> DataFrame:
        """The newest version of the product table, every row (sellable or not)."""
        return snapshot_at_version(self.t.products, newest_version(self.t.products))

    # -- diff -------------------------------------------------------------
    def sellable(self, version: int) -> DataFrame:
        rows, buckets = cat.sellable(snapshot_at_version(self.t.products, version)), self.config.snapshot_buckets
        if not buckets:
            return rows
        return bucketed_table(rows, f"sellable_{source_key(self.t.root)}_v{version}_in_{buckets}", DIFF_KEYS, buckets)

    @property
    def diff(self) -> DataFrame:
        return self._diff()

    @plan_step
    def _diff(self) -> DataFrame:
        v = self.versions
        raw = snapshot_diff(self.sellable(v.current), self.sellable(v.previous), PRICE_METRICS)
        return cat.with_names(raw, self.t.brands, self.t.vendors, self.t.groups).select(*PRICE_CHANGES_COLUMNS)

    def unmatched(self) -> DataFrame:
        v = self.versions
        return unmatched_rows(self.sellable(v.current), self.sellable(v.previous))

    @plan_step
    def parts(self) -> DataFrame:
        return domain_parts(self.t.fitments, self.t.vehicle_domains, self.config.domain)

    @plan_step
    def scoped(self) -> DataFrame:
        return scope_to_domain(self.diff, self.parts(), self.config.domain)

    # -- labels -----------------------------------------------------------
    @plan_step
    def brand_sales(self) -> DataFrame:
        """Sales lines that rank the brands; so for vendors."""
        return self.t.sales

    @plan_step
    def vendor_sales(self) -> DataFrame:
        return self.t.sales

    @plan_step
    def top_brands(self) -> DataFrame:
        c = self.config
        lines = trailing_sales(self.brand_sales(), c.as_of, c.days, c.order_type, BRAND_LINE_COLUMNS)
        return top_by_revenue(revenue_by_brand_name(lines, self.t.brands),
                              "manufacturer_id", "brand", self.config.top_n)

    @plan_step
    def top_vendors(self) -> DataFrame:
        c = self.config
        lines = trailing_sales(self.vendor_sales(), c.as_of, c.days, c.order_type, VENDOR_LINE_COLUMNS)
        return top_by_revenue(revenue_by_vendor_name(lines, self.t.vendors),
                              "vendor_id", "vendor", self.config.top_n)

    @plan_step
    def promo_entities(self) -> DataFrame:
        return cat.promo_entities(self.t.promotions, self.live, self.t.brands, self.t.vendors)

    @plan_step
    def brand_promo_end(self) -> DataFrame:
        return cat.last_promo_end(self.promo_entities(), "manufacturer_id", "brand") \
            .select("manufacturer_id", "brand", "last_promo_end")

    @plan_step
    def vendor_promo_end(self) -> DataFrame:
        return cat.last_promo_end(self.promo_entities(), "today_vendor_id", "vendor_name") \
            .select("today_vendor_id", "vendor_name", "last_promo_end")

    # -- brand sheets -----------------------------------------------------
    @plan_step
    def brand_shares(self) -> DataFrame:
        c = self.config
        counts = increase_counts(self.scoped(), ["domain", "manufacturer_id", "brand"], c.count_above)
        shares = with_shares(counts)
        promo = self.brand_promo_end().select(F.col("manufacturer_id").alias("_pid"), "last_promo_end")
        shares = shares.join(promo, shares["manufacturer_id"] == promo["_pid"], "left").drop("_pid")
        flagged = flag_top(shares, "manufacturer_id", self.top_brands(), "manufacturer_id")
        return alert_order(flagged.select("domain", "top_flag", "manufacturer_id", "brand", *SHARE_COLUMNS),
                           "manufacturer_id")

    @plan_step
    def brand_alerts(self) -> DataFrame:
        shares = self.brand_shares().where(both_shares_above(self.config.alert_above))
        return alert_order(shares, "manufacturer_id")

    def _listed(self) -> DataFrame:
        above = F.lit(self.config.alert_above)
        return self.diff.where(((F.col("cost_pct") > above) | (F.col("price_pct") > above))
                               & F.col("current_quantity").isNotNull() & (F.col("current_quantity") != 0))

    @plan_step
    def _in_shop_brands(self) -> DataFrame:
        # The brands of the brand shares are those with a diff row sold on the
        # shop; the full-row deduplication of the scoped diff does not change
        # that set, so it is skipped here.
        keys = self.parts().select("manufacturer_id", "mpn")
        return self.diff.join(keys, on=["manufacturer_id", "mpn"], how="left_semi") \
            .select("manufacturer_id").distinct()

    def brand_detail(self) -> DataFrame:
        # One id per brand, which does not grow with the data; so for vendors.
        rows = self._listed().join(F.broadcast(self._in_shop_brands()), on="manufacturer_id", how="left_semi")
        flagged = flag_top(rows, "manufacturer_id", self.top_brands(), "manufacturer_id")
        cols = ["manufacturer_id", "top_flag", "brand", *DETAIL_TAIL, "today_vendor_id", "vendor_name",
                *DETAIL_VALUES]
        return alert_order(flagged.select(*cols).distinct(), "manufacturer_id", *DETAIL_TIEBREAK)

    def brand_averages(self) -> DataFrame:
        means = average_changes(self.diff, ["manufacturer_id", "brand"], [COST, PRICE]) \
            .join(self._in_shop_brands(), on="manufacturer_id", how="left_semi")
        kept = means.where(any_mean_above([COST, PRICE], self.config.alert_above))
        flagged = flag_top(kept, "manufacturer_id", self.top_brands(), "manufacturer_id")
        return alert_order(flagged.select("manufacturer_id", "top_flag", "brand", "avg_cost_pct",
                                          "avg_price_pct"), "manufacturer_id", "brand")

    # -- vendor sheets ----------------------------------------------------
    @plan_step
    def vendor_sizes(self) -> DataFrame:
        return cat.catalog_size(self.live, "today_vendor_id")

    @plan_step
    def vendor_shares(self) -> DataFrame:
        c = self.config
        counts = self.scoped().groupBy("domain", "today_vendor_id", "vendor_name").agg(
            F.count_if(F.col("cost_pct") > F.lit(c.count_above)).alias("cost_up_count"),
            F.count_if(F.col("price_pct") > F.lit(c.count_above)).alias("price_up_count"))
        sizes = self.vendor_sizes().withColumnRenamed("today_vendor_id", "_vid")
        counts = counts.join(sizes, counts["today_vendor_id"] == sizes["_vid"], "left").drop("_vid")
        shares = with_shares(counts)
        promo = self.vendor_promo_end().select(F.col("today_vendor_id").alias("_pvid"), "last_promo_end")
        shares = shares.join(promo, shares["today_vendor_id"] == promo["_pvid"], "left").drop("_pvid")
        flagged = flag_top(shares, "today_vendor_id", self.top_vendors(), "vendor_id")
        return alert_order(flagged.select("domain", "top_flag", "today_vendor_id", "vendor_name",
                                          *SHARE_COLUMNS), "today_vendor_id")

    @plan_step
    def vendor_alerts(self) -> DataFrame:
        shares = self.vendor_shares().where(both_shares_above(self.config.alert_above))
        return alert_order(shares, "today_vendor_id")

    def _alerted_vendors(self) -> DataFrame:
        return self.vendor_alerts().select("today_vendor_id")

    def vendor_detail(self) -> DataFrame:
        rows = self._listed().join(F.broadcast(self._alerted_vendors().distinct()), on="today_vendor_id", how="left_semi")
        flagged = flag_top(rows, "today_vendor_id", self.top_vendors(), "vendor_id")
        cols = ["today_vendor_id", "top_flag", "vendor_name", "manufacturer_id", "brand", *DETAIL_TAIL,
                *DETAIL_VALUES]
        return alert_order(flagged.select(*cols).distinct(), "manufacturer_id", *DETAIL_TIEBREAK)

    def vendor_averages(self) -> DataFrame:
        means = average_changes(self.diff, ["today_vendor_id", "vendor_name"], [COST, PRICE]) \
            .join(self._alerted_vendors(), on="today_vendor_id", how="left_semi")
        kept = means.where(any_mean_above([COST, PRICE], self.config.alert_above))
        flagged = flag_top(kept, "today_vendor_id", self.top_vendors(), "vendor_id")
        return alert_order(flagged.select("today_vendor_id", "top_flag", "vendor_name", "avg_cost_pct",
                                          "avg_price_pct"), "today_vendor_id")

    # -- category view ----------------------------------------------------
    def category_alerts(self) -> DataFrame:
        """Brand alert regrouped by product category; every category returned."""
        c = self.config
        counts = increase_counts(self.scoped(), ["domain", "ptype_group_id", "group_name"], c.count_above)
        shares = with_shares(counts)
        return shares.select("domain", "ptype_group_id", "group_name", "total_mpn", "cost_up_count",
                             "cost_up_share", "price_up_count", "price_up_share",
                             both_shares_above(c.alert_above).alias("alerted")) \
            .orderBy(F.col("ptype_group_id").asc_nulls_last())

    def category_detail(self) -> DataFrame:
        """In-stock parts of alerted categories whose cost or price rose; parts without a category are one, too."""
        # One row per category, of which there are a few.
        alerted = F.broadcast(self.category_alerts().where("alerted").select(F.col("ptype_group_id").alias("_group")))
        rows = self._listed().join(alerted, F.col("ptype_group_id").eqNullSafe(F.col("_group")), "left_semi")
        order = ["ptype_group_id", "manufacturer_id", *DETAIL_TIEBREAK]
        return rows.select(*CATEGORY_DETAIL_COLUMNS).distinct().orderBy(*(F.col(c).asc_nulls_last() for c in order))

    def export_tables(self) -> dict[str, DataFrame]:
        """The brand and vendor alerts for readers: every value as text, without markup."""
        ids = {"brand": ("manufacturer_id", "brand"), "vendor": ("today_vendor_id", "vendor_name")}
        text = {"cost_up_share": pct_text, "price_up_share": pct_text, "last_promo_end": promo_text}
        tables = {"brand": self.brand_alerts(), "vendor": self.vendor_alerts()}
        return {entity: alerts.select(plain_text("domain").alias("domain"), plain_text("top_flag").alias("top_flag"),
                                      plain_text(ids[entity][0]).alias("id"), plain_text(ids[entity][1]).alias("name"),
                                      *(text.get(c, plain_text)(c).alias(c) for c in SHARE_COLUMNS))
                for entity, alerts in tables.items()}

    def sheets(self) -> dict[str, DataFrame]:
        """The six sheets of the report, by sheet name."""
        return {
            "Brand alerts": self.brand_alerts(),
            "Vendor alerts": self.vendor_alerts(),
            "Brands by MPN": self.brand_detail(),
            "Vendors by MPN": self.vendor_detail(),
            "Brand averages": self.brand_averages(),
            "Vendor averages": self.vendor_averages(),
        }


# -- (spark, root) entry points ------------------------------------------------

def price_changes(spark: SparkSession, root: str, **params) -> DataFrame:
    """Matched sellable products with cost and price changes and marks."""
    return PriceAlert.at(spark, root, **params).diff


def price_changes_from_buckets(spark: SparkSession, root: str, snapshot_buckets: int = 64, **params) -> DataFrame:
    """The same changes from snapshots that are stored in buckets once, so that a version is never shuffled again."""
    return PriceAlert.at(spark, root, snapshot_buckets=snapshot_buckets, **params).diff


def domain_price_changes(spark: SparkSession, root: str, **params) -> DataFrame:
    """Price changes of parts sold on the shop, identical rows collapsed."""
    return PriceAlert.at(spark, root, **params).scoped()


def price_brand_shares(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per shop and brand: distinct part numbers, rows rising over 5% in cost and in price, and their shares; top-20 label and last promotion end."""
    return PriceAlert.at(spark, root, **params).brand_shares()


def price_brand_alerts(spark: SparkSession, root: str, **params) -> DataFrame:
    """Brands whose cost share and price share both exceed 4.99%."""
    return PriceAlert.at(spark, root, **params).brand_alerts()


def price_vendor_shares(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per shop and current vendor: rows rising over 5% in cost and in price as shares of the vendor's whole live catalog."""
    return PriceAlert.at(spark, root, **params).vendor_shares()


def price_vendor_alerts(spark: SparkSession, root: str, **params) -> DataFrame:
    """Vendors whose cost share and price share both exceed 4.99%."""
    return PriceAlert.at(spark, root, **params).vendor_alerts()


def price_brand_detail(spark: SparkSession, root: str, **params) -> DataFrame:
    """In-stock parts of every in-shop brand whose cost or price rose over 4.99%, from the whole diff, one row per distinct listing."""
    return PriceAlert.at(spark, root, **params).brand_detail()


def price_vendor_detail(spark: SparkSession, root: str, **params) -> DataFrame:
    """In-stock parts of alerted vendors whose cost or price rose over 4.99%, from the whole diff."""
    return PriceAlert.at(spark, root, **params).vendor_detail()


def price_brand_averages(spark: SparkSession, root: str, **params) -> DataFrame:
    """Unrounded mean cost and price change per in-shop brand over the whole diff, kept when either exceeds 4.99%."""
    return PriceAlert.at(spark, root, **params).brand_averages()


def price_vendor_averages(spark: SparkSession, root: str, **params) -> DataFrame:
    """Unrounded mean cost and price change per alerted vendor over the whole diff, kept when either exceeds 4.99%."""
    return PriceAlert.at(spark, root, **params).vendor_averages()


def category_price_alerts(spark: SparkSession, root: str, **params) -> DataFrame:
    """The brand rise shares regrouped by product category, every category listed with an alert flag."""
    return PriceAlert.at(spark, root, **params).category_alerts()


def price_category_detail(spark: SparkSession, root: str, **params) -> DataFrame:
    """In-stock parts of alerted product categories whose cost or price rose over 4.99%, from the whole diff."""
    return PriceAlert.at(spark, root, **params).category_detail()


def unmatched_snapshot_rows(spark: SparkSession, root: str, **params) -> DataFrame:
    """Sellable rows present in only one of the compared versions (dropped by the diff)."""
    return PriceAlert.at(spark, root, **params).unmatched()

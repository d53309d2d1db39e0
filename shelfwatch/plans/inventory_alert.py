"""Inventory change alert.

Compares the sellable product table, with each product's zone-1 shipping rate
attached, against its previous load.  Per shop and brand (and per vendor) six
rates are computed over matched part numbers: restocks, stock-outs, and cost,
price, shipping-cost and shipping-price changes in either direction.  An
entity alerts when any rate reaches 5%.  Part-level sheets and mean changes
read the whole diff of alerted entities.

Product and shipping baselines are resolved independently: each takes its
second-newest load, or the third-newest when the newest two are under an hour
apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import pct_text, plain_text
from ..operators import catalog as cat
from ..operators.diff import INVENTORY_METRICS, snapshot_diff, stock_marks
from ..operators.ranking import (BRAND_LINE_COLUMNS, VENDOR_LINE_COLUMNS, flag_top, revenue_by_brand_name,
                                 revenue_by_vendor_name, top_by_revenue, trailing_sales)
from ..operators.scope import DEFAULT_DOMAIN, domain_parts, scope_to_domain
from ..operators.summaries import (RATE_MARKS, alert_order, any_change, any_rate_at_least,
                                   average_changes, change_rates)
from ..sources.tables import Tables
from ..sources.versions import (GAP_OPERATIONS, InsufficientHistory, VersionPair, baseline_by_gap, newest_version,
                                snapshot_at_version, versions_or_baseline)
from . import defaults
from .common import DETAIL_TIEBREAK, PlanSteps, plan_step

INVENTORY_CHANGES_COLUMNS = [
    "id", "manufacturer_id", "brand", "mpn", "ptype_id", "ptype_group_id", "group_name",
    "today_vendor_id", "vendor_name",
    "current_quantity", "previous_quantity", "quantity_pct", "quantity_mark",
    "current_cost", "previous_cost", "cost_pct", "cost_mark",
    "current_price", "previous_price", "price_pct", "price_mark",
    "current_ship_cost", "previous_ship_cost", "ship_cost_pct", "ship_cost_mark",
    "current_ship_price", "previous_ship_price", "ship_price_pct", "ship_price_mark",
    "out_of_stock", "back_in_stock",
]
RATE_COLUMNS = [rate for rate, _ in RATE_MARKS]
DETAIL_VALUES = [
    "current_quantity", "previous_quantity", "quantity_pct", "current_cost", "previous_cost",
    "cost_pct", "current_price", "previous_price", "price_pct", "current_ship_cost",
    "previous_ship_cost", "ship_cost_pct", "current_ship_price", "previous_ship_price",
    "ship_price_pct", "out_of_stock",
]
# Display headers of the six rates in the message tables.
RATE_HEADERS = [
    "in_stock_change_percentage", "out_of_stock_change_percentage", "cost_changed_percentage",
    "price_changed_percentage", "ship_cost_changed_percentage", "ship_price_changed_percentage",
]


@dataclass(frozen=True)
class InventoryAlertConfig:
    as_of: str = defaults.ALERT_AS_OF
    domain: str = DEFAULT_DOMAIN
    top_n: int = 100
    order_type: str = "Saled_order"
    days: int = 30
    zone: int = 1
    commit_cap: int = 10
    gap_s: int = 3600
    alert_at_least: float = 5.0
    product_operation: str = GAP_OPERATIONS["product"]
    shipping_operation: str = GAP_OPERATIONS["shipping"]
    product_current: int | None = None
    product_previous: int | None = None
    shipping_current: int | None = None
    shipping_previous: int | None = None
    to: tuple = field(default=defaults.INVENTORY_TO)
    cc: tuple = field(default=defaults.INVENTORY_CC)


class InventoryAlert(PlanSteps):
    """All sheets of one inventory-alert run, sharing one diff definition."""

    def __init__(self, tables: Tables, config: InventoryAlertConfig | None = None):
        self.t = tables
        self.config = config or InventoryAlertConfig()
        self._init_steps()

    @classmethod
    def at(cls, spark: SparkSession, root: str, **params) -> "InventoryAlert":
        return cls(Tables(spark, root), replace(InventoryAlertConfig(), **params))

    # -- versions ---------------------------------------------------------
    def baselines(self) -> DataFrame:
        c = self.config
        ops = {"product": c.product_operation, "shipping": c.shipping_operation}
        return baseline_by_gap(self.t.commits, ops, c.commit_cap, c.gap_s)

    @cached_property
    def product_versions(self) -> VersionPair:
        """The compared versions; what the parameters leave open comes from the baseline."""
        return versions_or_baseline("product", self.config.product_current, self.config.product_previous, self.baselines)

    @cached_property
    def shipping_versions(self) -> VersionPair:
        return versions_or_baseline("shipping", self.config.shipping_current, self.config.shipping_previous, self.baselines)

    def current_versions(self) -> tuple[int, int]:
        """The current product and shipping version; no earlier commit is needed."""
        c = self.config
        if c.product_current is not None and c.shipping_current is not None:
            return c.product_current, c.shipping_current
        found = {r["table_name"]: r["current_version"] for r in self.baselines().collect()}  # two rows
        current = tuple(found.get(name) if given is None else given
                        for name, given in (("product", c.product_current), ("shipping", c.shipping_current)))
        if None in current:
            raise InsufficientHistory("the product or the shipping table has no qualifying commit")
        return current

    @cached_property
    def live(self) -> DataFrame:
        """The newest version of the product table, every row (sellable or not)."""
        return snapshot_at_version(self.t.products, newest_version(self.t.products))

    # -- diff -------------------------------------------------------------
    def sellable(self, version: int) -> DataFrame:
        return cat.sellable(snapshot_at_version(self.t.products, version))

    def rates(self, version: int) -> DataFrame:
        return cat.zone_rates(snapshot_at_version(self.t.shipping, version), self.config.zone)

    def with_shipping(self, product_version: int, shipping_version: int) -> DataFrame:
        return cat.with_shipping(self.sellable(product_version), self.rates(shipping_version))

    @property
    def diff(self) -> DataFrame:
        return self._diff()

    @plan_step
    def _diff(self) -> DataFrame:
        p, s = self.product_versions, self.shipping_versions
        raw = snapshot_diff(self.with_shipping(p.current, s.current),
                            self.with_shipping(p.previous, s.previous), INVENTORY_METRICS)
        marked = stock_marks(raw)
        return cat.with_names(marked, self.t.brands, self.t.vendors, self.t.groups) \
            .select(*INVENTORY_CHANGES_COLUMNS)

    def stock_transitions(self) -> DataFrame:
        d = self.diff.where((F.col("out_of_stock") == 1) | (F.col("back_in_stock") == 1))
        return d.select("id", "manufacturer_id", "brand", "mpn", "today_vendor_id", "vendor_name",
                        "previous_quantity", "current_quantity",
                        F.when(F.col("out_of_stock") == 1, F.lit("out")).otherwise(F.lit("back"))
                        .alias("transition"))

    @plan_step
    def scoped(self) -> DataFrame:
        parts = domain_parts(self.t.fitments, self.t.vehicle_domains, self.config.domain)
        return scope_to_domain(self.diff, parts, self.config.domain)

    # -- labels -----------------------------------------------------------
    @plan_step
    def top_brands(self) -> DataFrame:
        c = self.config
        lines = trailing_sales(self.t.sales, c.as_of, c.days, c.order_type, BRAND_LINE_COLUMNS)
        return top_by_revenue(revenue_by_brand_name(lines, self.t.brands),
                              "manufacturer_id", "brand", self.config.top_n)

    @plan_step
    def top_vendors(self) -> DataFrame:
        c = self.config
        lines = trailing_sales(self.t.sales, c.as_of, c.days, c.order_type, VENDOR_LINE_COLUMNS)
        return top_by_revenue(revenue_by_vendor_name(lines, self.t.vendors),
                              "vendor_id", "vendor", self.config.top_n)

    # -- summaries --------------------------------------------------------
    @plan_step
    def brand_rates(self) -> DataFrame:
        rates = change_rates(self.scoped(), ["domain", "manufacturer_id", "brand"])
        sizes = cat.catalog_size(self.live, "manufacturer_id").withColumnRenamed("manufacturer_id", "_bid")
        rates = rates.join(sizes, rates["manufacturer_id"] == sizes["_bid"], "left").drop("_bid")
        flagged = flag_top(rates, "manufacturer_id", self.top_brands(), "manufacturer_id")
        return alert_order(flagged.select("domain", "top_flag", "manufacturer_id", "brand", "total_mpn",
                                          "mpn_changed", *RATE_COLUMNS), "manufacturer_id")

    @plan_step
    def brand_alerts(self) -> DataFrame:
        return alert_order(self.brand_rates().where(any_rate_at_least(self.config.alert_at_least)),
                           "manufacturer_id")

    @plan_step
    def vendor_rates(self) -> DataFrame:
        rates = change_rates(self.scoped(), ["domain", "today_vendor_id", "vendor_name"])
        sizes = cat.catalog_size(self.live, "today_vendor_id").withColumnRenamed("today_vendor_id", "_vid")
        rates = rates.join(sizes, rates["today_vendor_id"] == sizes["_vid"], "left").drop("_vid")
        flagged = flag_top(rates, "today_vendor_id", self.top_vendors(), "vendor_id")
        return alert_order(flagged.select("domain", "top_flag", "today_vendor_id", "vendor_name",
                                          "total_mpn", "mpn_changed", *RATE_COLUMNS), "today_vendor_id")

    @plan_step
    def vendor_alerts(self) -> DataFrame:
        return alert_order(self.vendor_rates().where(any_rate_at_least(self.config.alert_at_least)),
                           "today_vendor_id")

    def category_rates(self) -> DataFrame:
        """Every product category on the shop, alerting or not; a missing category is one of them."""
        rates = change_rates(self.scoped(), ["domain", "ptype_group_id", "group_name"])
        return rates.select("domain", "ptype_group_id", "group_name", "mpn_changed", *RATE_COLUMNS,
                            F.coalesce(any_rate_at_least(self.config.alert_at_least), F.lit(False)).alias("alerted")) \
            .orderBy(F.col("ptype_group_id").asc_nulls_last())

    # -- drill-downs: the alerted ids are one per brand or vendor and do not grow with the data --
    def brand_detail(self) -> DataFrame:
        ids = self.brand_alerts().select("manufacturer_id")
        rows = self.diff.where(any_change(INVENTORY_METRICS)).join(F.broadcast(ids), on="manufacturer_id", how="left_semi")
        flagged = flag_top(rows, "manufacturer_id", self.top_brands(), "manufacturer_id")
        cols = ["manufacturer_id", "top_flag", "brand", "mpn", "ptype_id", "ptype_group_id", "group_name",
                "today_vendor_id", "vendor_name", *DETAIL_VALUES]
        return alert_order(flagged.select(*cols).distinct(), "manufacturer_id", *DETAIL_TIEBREAK)

    def vendor_detail(self) -> DataFrame:
        ids = self.vendor_alerts().select("today_vendor_id")
        rows = self.diff.where(any_change(INVENTORY_METRICS)).join(F.broadcast(ids), on="today_vendor_id", how="left_semi")
        flagged = flag_top(rows, "today_vendor_id", self.top_vendors(), "vendor_id")
        cols = ["today_vendor_id", "top_flag", "vendor_name", "manufacturer_id", "brand", "mpn", "ptype_id",
                "ptype_group_id", "group_name", *DETAIL_VALUES]
        return alert_order(flagged.select(*cols).distinct(), "manufacturer_id", *DETAIL_TIEBREAK)

    def brand_averages(self) -> DataFrame:
        ids = self.brand_alerts().select("manufacturer_id")
        means = average_changes(self.diff, ["manufacturer_id", "brand"], INVENTORY_METRICS).join(ids, on="manufacturer_id", how="left_semi")
        flagged = flag_top(means, "manufacturer_id", self.top_brands(), "manufacturer_id")
        return alert_order(flagged.select("manufacturer_id", "top_flag", "brand",
                                          *[f"avg_{m.pct}" for m in INVENTORY_METRICS]), "manufacturer_id")

    def vendor_averages(self) -> DataFrame:
        ids = self.vendor_alerts().select("today_vendor_id")
        means = average_changes(self.diff, ["today_vendor_id", "vendor_name"], INVENTORY_METRICS).join(ids, on="today_vendor_id", how="left_semi")
        flagged = flag_top(means, "today_vendor_id", self.top_vendors(), "vendor_id")
        return alert_order(flagged.select("today_vendor_id", "top_flag", "vendor_name",
                                          *[f"avg_{m.pct}" for m in INVENTORY_METRICS]), "today_vendor_id")

    # -- message tables ---------------------------------------------------
    @staticmethod
    def _sheet(alerts: DataFrame, top_header: str, id_col: str, name_col: str) -> DataFrame:
        order = [F.when(F.col("top_flag") == "Yes", F.lit(0)).otherwise(F.lit(1)), F.col(id_col).asc_nulls_last()]
        return alerts.orderBy(*order).select(
            plain_text("domain").alias("domain"), plain_text("top_flag").alias(top_header),
            plain_text(id_col).alias("id"), plain_text(name_col).alias(name_col),
            plain_text("total_mpn").alias("total_mpn"), plain_text("mpn_changed").alias("mpn_changed"),
            *[pct_text(rate).alias(header) for rate, header in zip(RATE_COLUMNS, RATE_HEADERS)])

    def brand_sheet(self) -> DataFrame:
        return self._sheet(self.brand_alerts(), "top_100_brand", "manufacturer_id", "brand")

    def vendor_sheet(self) -> DataFrame:
        return self._sheet(self.vendor_alerts(), "top_100_vendor", "today_vendor_id", "vendor_name")

    def sheets(self) -> dict[str, DataFrame]:
        """The six sheets of the report, by sheet name."""
        return {
            "Top brands by MPN": self.brand_detail(),
            "Top Vendors by MPN": self.vendor_detail(),
            "Top brands AVG change": self.brand_averages(),
            "Top Vendors AVG change": self.vendor_averages(),
            "Brand alerts": self.brand_alerts(),
            "Vendor alerts": self.vendor_alerts(),
        }


# -- (spark, root) entry points ------------------------------------------------

def products_with_shipping(spark: SparkSession, root: str, **params) -> DataFrame:
    """Sellable products of the current load with their vendor's zone rate attached."""
    plan = InventoryAlert.at(spark, root, **params)
    return plan.with_shipping(*plan.current_versions())


def inventory_changes(spark: SparkSession, root: str, **params) -> DataFrame:
    """Matched sellable products with shipping: changes and marks for stock, cost, price and zone shipping, plus stock-out and restock marks."""
    return InventoryAlert.at(spark, root, **params).diff


def domain_inventory_changes(spark: SparkSession, root: str, **params) -> DataFrame:
    """Inventory changes of parts sold on the shop, identical rows collapsed."""
    return InventoryAlert.at(spark, root, **params).scoped()


def stock_transitions(spark: SparkSession, root: str, **params) -> DataFrame:
    """Diff rows that went out of stock or came back in stock."""
    return InventoryAlert.at(spark, root, **params).stock_transitions()


def inventory_brand_rates(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per shop and brand: matched part numbers and the six change rates; top-100 label and catalog size."""
    return InventoryAlert.at(spark, root, **params).brand_rates()


def inventory_brand_alerts(spark: SparkSession, root: str, **params) -> DataFrame:
    """Brands where any of the six change rates reaches 5%."""
    return InventoryAlert.at(spark, root, **params).brand_alerts()


def inventory_category_rates(spark: SparkSession, root: str, **params) -> DataFrame:
    """The six change rates of every product category on the shop."""
    return InventoryAlert.at(spark, root, **params).category_rates()


def inventory_vendor_rates(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per shop and current vendor: matched part numbers and the six change rates."""
    return InventoryAlert.at(spark, root, **params).vendor_rates()


def inventory_vendor_alerts(spark: SparkSession, root: str, **params) -> DataFrame:
    """Vendors where any of the six change rates reaches 5%."""
    return InventoryAlert.at(spark, root, **params).vendor_alerts()


def inventory_brand_detail(spark: SparkSession, root: str, **params) -> DataFrame:
    """Changed parts of alerted brands from the whole diff, one row per distinct listing."""
    return InventoryAlert.at(spark, root, **params).brand_detail()


def inventory_vendor_detail(spark: SparkSession, root: str, **params) -> DataFrame:
    """Changed parts of alerted vendors from the whole diff, one row per distinct listing."""
    return InventoryAlert.at(spark, root, **params).vendor_detail()


def inventory_brand_averages(spark: SparkSession, root: str, **params) -> DataFrame:
    """Unrounded mean stock, cost, price and shipping changes per alerted brand."""
    return InventoryAlert.at(spark, root, **params).brand_averages()


def inventory_vendor_averages(spark: SparkSession, root: str, **params) -> DataFrame:
    """Unrounded mean stock, cost, price and shipping changes per alerted vendor."""
    return InventoryAlert.at(spark, root, **params).vendor_averages()


def inventory_brand_sheet(spark: SparkSession, root: str, **params) -> DataFrame:
    """The brand alert table as text, rates as fixed two-decimal percentages."""
    return InventoryAlert.at(spark, root, **params).brand_sheet()


def inventory_vendor_sheet(spark: SparkSession, root: str, **params) -> DataFrame:
    """The vendor alert table as text, rates as fixed two-decimal percentages."""
    return InventoryAlert.at(spark, root, **params).vendor_sheet()

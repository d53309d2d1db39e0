"""Declared schemas of the input tables and a reader bound to one folder.

Every table is read with its declared schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.  A
folder holds one ``<name>.parquet`` dataset per table; a dataset may be a single
file or a directory of part files (for example one partitioned by ``version``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of each input table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "table_commits": (
        "table_name string, version bigint, committed_at timestamp, operation string"
    ),
    "product_versions": (
        "version bigint, id bigint, manufacturer_id bigint, mpn string, ptype_id bigint, "
        "ptype_group_id bigint, original_vendor_id bigint, original_price double, "
        "original_cost double, today_vendor_id bigint, total_quantity bigint, "
        "today_cost double, today_price double, forsale string"
    ),
    "shipping_versions": (
        "version bigint, vendor_id bigint, product_id bigint, shipping_price double, "
        "shipping_cost double, shipping_zone_id bigint"
    ),
    "revenue_lines": (
        "line_id bigint, order_no string, order_date date, brand string, vendor string, "
        "mpn string, gross_revenue decimal(18,2), order_type string, loaded_at timestamp"
    ),
    "brands": "manufacturer_id bigint, manufacturer string",
    "vendor_accounts": "vendor_id bigint, vendor_name string, sales_name string",
    "ptype_groups": "id bigint, name string",
    "catalog_fitments": (
        "catalog_product_id bigint, sku string, manufacturer_id bigint, vehicle_id bigint"
    ),
    "vehicle_domains": "catalog_vehicle_id bigint, domain string",
    "promotions": "promo_id bigint, product_id bigint, start_date timestamp, end_date timestamp",
    "agent_activity": (
        "activity_id bigint, ts timestamp, agent_no string, agent_name string, "
        "team_no string, team_name string, supervisor_name string, site_region string, "
        "orders bigint, gross_revenue decimal(18,2), interactions bigint, loaded_at timestamp"
    ),
    "cc_recipients": "team_no string, email string, type string, activ string",
}


def literal_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small fixed table (a parameter grid) built from literals inside the SQL engine.

    ``schema`` is Spark DDL such as ``"period string, site_region string"``.
    """
    fields = [part.strip().split(" ", 1) for part in schema.split(", ")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy accessors for every input table under one folder.

    Each property returns a fresh lazy scan; nothing is read until an action
    runs, and each plan only scans the columns it uses.
    """

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def commits(self) -> DataFrame:
        return self.read("table_commits")

    @property
    def products(self) -> DataFrame:
        return self.read("product_versions")

    @property
    def shipping(self) -> DataFrame:
        return self.read("shipping_versions")

    @property
    def sales(self) -> DataFrame:
        return self.read("revenue_lines")

    @property
    def brands(self) -> DataFrame:
        return self.read("brands")

    @property
    def vendors(self) -> DataFrame:
        return self.read("vendor_accounts")

    @property
    def groups(self) -> DataFrame:
        return self.read("ptype_groups")

    @property
    def fitments(self) -> DataFrame:
        return self.read("catalog_fitments")

    @property
    def vehicle_domains(self) -> DataFrame:
        return self.read("vehicle_domains")

    @property
    def promotions(self) -> DataFrame:
        return self.read("promotions")

    @property
    def activity(self) -> DataFrame:
        return self.read("agent_activity")

    @property
    def recipients(self) -> DataFrame:
        return self.read("cc_recipients")

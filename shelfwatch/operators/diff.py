"""Diff of two snapshots of the product table under the four-part product key.

Both sides are joined on ``(manufacturer_id, mpn, today_vendor_id,
original_vendor_id)``.  The join is an ordinary inner equi-join: NULL key parts
never match, products that appear, vanish, are delisted or switch vendor drop
out, and repeated keys multiply.  For every metric the diff carries the current
and previous values, the rounded percent change and a 0/1 change mark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import change_mark, pct_change

DIFF_KEYS = ["manufacturer_id", "mpn", "today_vendor_id", "original_vendor_id"]
# Identity columns a diff row takes from the current snapshot.
IDENTITY_COLUMNS = ["id", "manufacturer_id", "mpn", "ptype_id", "ptype_group_id", "today_vendor_id"]


@dataclass(frozen=True)
class Metric:
    """A compared column: ``source`` in the snapshot, ``name`` in output column names."""

    source: str
    name: str
    change: bool = True
    current_name: str | None = None
    previous_name: str | None = None

    @property
    def current(self) -> str:
        return self.current_name or f"current_{self.name}"

    @property
    def previous(self) -> str:
        return self.previous_name or f"previous_{self.name}"

    @property
    def pct(self) -> str:
        return f"{self.name}_pct"

    @property
    def mark(self) -> str:
        return f"{self.name}_mark"


QUANTITY = Metric("total_quantity", "quantity")
QUANTITY_LEVEL = Metric("total_quantity", "quantity", change=False)
COST = Metric("today_cost", "cost")
PRICE = Metric("today_price", "price")
SHIP_COST = Metric("shipping_cost", "ship_cost")
SHIP_PRICE = Metric("shipping_price", "ship_price")

PRICE_METRICS = [QUANTITY_LEVEL, COST, PRICE]
INVENTORY_METRICS = [QUANTITY, COST, PRICE, SHIP_COST, SHIP_PRICE]


def snapshot_diff(cur: DataFrame, prev: DataFrame, metrics: list[Metric],
                  keys: list[str] | None = None, pair_keys: list[str] | None = None) -> DataFrame:
    """Join two snapshots on ``keys`` and emit old, new, change and mark per metric.

    ``pair_keys`` are extra equality columns present on both sides (for
    example the version pair when many pairs are diffed in one job).
    """
    keys = list(keys or DIFF_KEYS)
    pair_keys = list(pair_keys or [])
    join_cols = pair_keys + keys
    carry = [c for c in IDENTITY_COLUMNS if c not in keys]
    c = cur.select(*join_cols, *carry, *[F.col(m.source).alias(m.current) for m in metrics])
    p = prev.select(*join_cols, *[F.col(m.source).alias(m.previous) for m in metrics])
    joined = c.join(p, on=join_cols, how="inner")
    out = [*pair_keys, *IDENTITY_COLUMNS]
    for m in metrics:
        out += [m.current, m.previous]
        if m.change:
            pct = pct_change(F.col(m.current), F.col(m.previous))
            out += [pct.alias(m.pct), change_mark(pct).alias(m.mark)]
    return joined.select(*out)


def stock_marks(diff: DataFrame, current: str = "current_quantity",
                previous: str = "previous_quantity") -> DataFrame:
    """Add ``out_of_stock`` (non-zero to 0) and ``back_in_stock`` (0 to non-zero); NULL marks neither."""
    cur, prev = F.col(current), F.col(previous)
    return diff.withColumns({
        "out_of_stock": F.when((cur == 0) & (prev != 0), F.lit(1)).otherwise(F.lit(0)),
        "back_in_stock": F.when((prev == 0) & (cur != 0), F.lit(1)).otherwise(F.lit(0)),
    })


def unmatched_rows(cur: DataFrame, prev: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of either side with no partner under ``keys``: side ``new`` or ``gone``.

    Anti joins keep rows with a NULL key part, which can never match.
    """
    keys = list(keys or DIFF_KEYS)
    cols = ["id", "manufacturer_id", "mpn", "today_vendor_id", "original_vendor_id"]
    new = cur.join(prev.select(*keys), on=keys, how="left_anti").select(F.lit("new").alias("side"), *cols)
    gone = prev.join(cur.select(*keys), on=keys, how="left_anti").select(F.lit("gone").alias("side"), *cols)
    return new.unionByName(gone)

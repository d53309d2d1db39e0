"""Numeric column expressions: percent change, change marks and exact ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Ratios of integers and of money are rounded exactly (integer
arithmetic, half away from zero) instead of through a binary double, so a
share such as 1/160 = 0.625% always rounds to 0.63.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values closer than this are treated as unchanged.
CHANGE_TOLERANCE = 1e-10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(cur: Column | str, prev: Column | str, eps: float = CHANGE_TOLERANCE) -> Column:
    """Percent change from ``prev`` to ``cur`` rounded half away from zero to 2 places.

    0 when either side is NULL, when ``prev`` is 0, or when the two differ by
    less than ``eps``.  A drop to 0 reads -100; a rise from 0 reads 0.
    """
    c = _col(cur).cast("double")
    p = _col(prev).cast("double")
    unchanged = c.isNull() | p.isNull() | (p == 0) | (F.abs(c - p) < F.lit(eps))
    return F.when(unchanged, F.lit(0.0)).otherwise(
        F.round(F.try_divide(c - p, p) * 100, 2))


def change_mark(pct: Column | str) -> Column:
    """1 when a (rounded) percent change is not 0, else 0."""
    return F.when(_col(pct) != 0, F.lit(1)).otherwise(F.lit(0))


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def exact_ratio(num_units: Column | str, den: Column | str, scale: int = 2,
                num_scale: int = 0, times: int = 1) -> Column:
    """``num * times / den`` rounded half away from zero to ``scale`` places, as double.

    ``num_units`` is an integer count of ``10**-num_scale`` units (cents have
    ``num_scale=2``).  The rounding is done in 64-bit integer arithmetic, so it
    is exact; the result is NULL when ``num`` or ``den`` is NULL or ``den`` is 0.
    """
    n = _col(num_units).cast("long") * F.lit(times * 10 ** scale)
    d = _col(den).cast("long") * F.lit(10 ** num_scale)
    q = _idiv(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2) * F.signum(n).cast("long") * F.signum(d).cast("long")
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        q.cast("double") / F.lit(float(10 ** scale)))


def share_pct(count: Column | str, total: Column | str) -> Column:
    """``count / total * 100`` rounded half away from zero to 2 places; NULL if total is NULL or 0."""
    return exact_ratio(count, total, scale=2, times=100)


def ratio_or_zero(num_units: Column | str, den: Column | str, num_scale: int = 0,
                  times: int = 1) -> Column:
    """Exact 2-place ratio that reads 0 when the divisor is NULL or 0 or the dividend is NULL."""
    return F.coalesce(exact_ratio(num_units, den, 2, num_scale, times), F.lit(0.0))


def ratio_if_positive(num_units: Column | str, den: Column | str, num_scale: int = 0,
                      times: int = 1) -> Column:
    """Exact 2-place ratio that reads 0 unless the divisor is positive."""
    d = _col(den)
    return F.when(d > 0, F.coalesce(exact_ratio(num_units, d, 2, num_scale, times), F.lit(0.0))
                  ).otherwise(F.lit(0.0))


def money_cents(amount: Column | str) -> Column:
    """A two-decimal money amount as a whole number of cents (exact)."""
    return (_col(amount) * 100).cast("decimal(38,0)").cast("long")


def exact_mean(pct: Column | str) -> Column:
    """Mean of a 2-decimal value, summed exactly as a decimal and divided once.

    The result does not depend on the order rows are summed in, unlike a
    floating-point ``avg``.
    """
    c = _col(pct)
    total = F.sum(c.cast("decimal(38,2)"))
    return (total.cast("double") / F.count(c)).cast("double")

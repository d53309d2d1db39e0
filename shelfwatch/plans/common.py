"""Shared plumbing of the report plans."""

from __future__ import annotations

import functools

# Secondary sort keys of part-level sheets.  They make the order total and let
# the range partitioner of the final sort split one brand's rows over many
# tasks, so a brand holding a large share of the parts is not sorted in one.
DETAIL_TIEBREAK = ["today_vendor_id", "mpn", "current_cost", "current_price"]


def plan_step(fn):
    """Build a report's named intermediate once per plan object.

    The DataFrame (a lazy plan, not data) is kept so that every sheet of one
    run refers to the same plan; a result registered with ``use(name, df)``,
    for example one already written by a job, takes precedence.
    """
    name = fn.__name__

    @functools.wraps(fn)
    def wrapper(self):
        if name in self._stored:
            return self._stored[name]
        if name not in self._built:
            self._built[name] = fn(self)
        return self._built[name]

    return wrapper


class PlanSteps:
    """Mixin holding built and registered intermediates of one report run."""

    def _init_steps(self) -> None:
        self._stored = {}
        self._built = {}

    def use(self, name: str, df) -> None:
        """Serve ``name`` (``top_brands``, ``brand_alerts``...) from an existing result."""
        self._stored[name] = df
        self._built.clear()

    def use_diff(self, diff) -> None:
        self.use("_diff", diff)

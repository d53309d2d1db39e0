"""Price questions around the daily alert: what it can't see, what changed since the last one, and missed days."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import pct_change
from ..functions.text import ts_lit
from ..operators import catalog as cat
from ..operators.diff import DIFF_KEYS
from ..operators.ranking import BRAND_LINE_COLUMNS, VENDOR_LINE_COLUMNS, daily_sales, trailing_sales
from ..operators.summaries import both_shares_above
from ..sources.sinks import replace_message
from ..sources.tables import Tables, literal_frame
from .jobs import default_out_dir, materialize, run_folder
from .messages import price_message
from .price_alert import PriceAlert, PriceAlertConfig


def vendor_switches(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Products (by ``id``) that lost one vendor and got another, with both vendors' costs and prices.

    A vendor that a product has in both snapshots didn't change.  Rows of an id that remain are all paired.
    """
    def side(rows: DataFrame, other: DataFrame, name: str, *more: str) -> DataFrame:
        kept = rows.where("today_vendor_id is not null").join(other.select("id", "today_vendor_id"), ["id", "today_vendor_id"], "left_anti")
        return kept.select("id", *more, F.col("today_vendor_id").alias(f"{name}_vendor_id"), F.col("today_cost").alias(f"{name}_cost"),
                           F.col("today_price").alias(f"{name}_price")).distinct()

    pairs = side(current, previous, "current", "manufacturer_id", "mpn").join(side(previous, current, "previous"), "id")
    return pairs.withColumns({f"{m}_pct": pct_change(f"current_{m}", f"previous_{m}") for m in ("cost", "price")})


def vendor_switch_changes(spark: SparkSession, root: str, **params) -> DataFrame:
    """What a change of vendor did to a product's cost and price; alerts only compare equal vendors."""
    plan = PriceAlert.at(spark, root, **params)
    rows = cat.with_brand(vendor_switches(plan.sellable(plan.versions.current), plan.sellable(plan.versions.previous)), plan.t.brands)
    for side in ("previous", "current"):
        rows = cat.with_vendor(rows, plan.t.vendors, f"{side}_vendor_id").withColumnRenamed("vendor_name", f"{side}_vendor_name")
    return rows.select("id", "manufacturer_id", "brand", "mpn", "previous_vendor_id", "previous_vendor_name", "current_vendor_id",
                       "current_vendor_name", "previous_cost", "current_cost", "cost_pct", "previous_price", "current_price", "price_pct").distinct()


def creeping_rises(snapshots: DataFrame, above: float = 5.0) -> DataFrame:
    """Parts whose cost or price rose by more than ``above`` percent over all versions, but in no single step.

    A part's value in a version is its lowest one; missing and zero values are skipped.
    """
    lowest = lambda c: F.min(F.when(F.col(c) != 0, F.col(c)))
    values = snapshots.dropna(subset=DIFF_KEYS).groupBy(*DIFF_KEYS, "version").agg(lowest("today_cost").alias("cost"), lowest("today_price").alias("price"))
    each = values.select(*DIFF_KEYS, "version", F.explode(F.create_map(F.lit("cost"), "cost", F.lit("price"), "price")).alias("metric", "value")).where("value is not null")
    before = F.lag("value").over(Window.partitionBy(*DIFF_KEYS, "metric").orderBy("version"))
    steps = each.withColumn("step", F.when(before.isNotNull(), pct_change(F.col("value"), before)))
    spans = steps.groupBy(*DIFF_KEYS, "metric").agg(
        F.min("version").alias("from_version"), F.max("version").alias("to_version"), F.min_by("value", "version").alias("first_value"),
        F.max_by("value", "version").alias("last_value"), F.max("step").alias("largest_step_pct"))
    return spans.withColumn("total_pct", pct_change("last_value", "first_value")).where((F.col("total_pct") > above) & (F.col("largest_step_pct") <= above))


def creeping_price_rises(spark: SparkSession, root: str, first_version: int | None = None, last_version: int | None = None) -> DataFrame:
    """Parts whose cost or price crept up by more than 5% without a step that a daily alert would see."""
    t = Tables(spark, root)
    rows = t.products.where(F.col("forsale") != "no")
    if first_version is not None:
        rows = rows.where(F.col("version") >= first_version)
    if last_version is not None:
        rows = rows.where(F.col("version") <= last_version)
    return cat.with_brand(creeping_rises(rows), t.brands).select(
        "manufacturer_id", "brand", "mpn", "today_vendor_id", "original_vendor_id", "metric", "from_version", "to_version",
        "first_value", "last_value", "total_pct", "largest_step_pct")


def margin_losses(spark: SparkSession, root: str, **params) -> DataFrame:
    """Parts whose cost rise was not passed on in full, with their margins and recent revenue, best sellers first."""
    plan = PriceAlert.at(spark, root, **params)
    c = plan.config
    sold = trailing_sales(plan.t.sales, c.as_of, c.days, c.order_type, ["line_id", "brand", "mpn", "gross_revenue"])
    gross = sold.groupBy("brand", "mpn").agg(F.sum("gross_revenue").alias("gross"))
    margin = lambda side: ((F.col(f"{side}_price") - F.col(f"{side}_cost")) / F.col(f"{side}_price") * 100).alias(f"{side}_margin")
    lost = plan.diff.where("cost_pct > 0 and cost_pct > price_pct and current_price <> 0 and previous_price <> 0")
    rows = lost.select("id", "manufacturer_id", "brand", "mpn", "today_vendor_id", "vendor_name", "previous_cost", "current_cost", "cost_pct",
                       "previous_price", "current_price", "price_pct", margin("previous"), margin("current")).distinct()
    told = rows.join(gross, ["brand", "mpn"], "left").withColumn("gross", F.coalesce("gross", F.lit(0)).cast("decimal(28,2)"))
    return told.select(*rows.columns[:-2], "previous_margin", "current_margin", "gross").orderBy(F.desc("gross"), "id")


def known_versions(plan: PriceAlert, until: Column) -> tuple[int | None, int | None]:
    """The pair that the alert would have compared with only the commits up to a time; ``None`` where there is none."""
    known = PriceAlert(plan.t, plan.config)
    known.t = replace(plan.t, _cache={"table_commits": plan.t.commits.where(F.col("committed_at") <= until)})
    row = known.baselines().where("table_name = 'product'").select("current_version", "previous_version").first()
    return tuple(row) if row else (None, None)


def _entity_shares(plan: PriceAlert) -> DataFrame:
    """Brand and vendor shares in one table, marked where they are alerted."""
    parts = [shares.select("domain", F.lit(entity).alias("entity"), F.col(key).alias("id"), F.col(name).alias("name"), "cost_up_share",
                           "price_up_share", both_shares_above(plan.config.alert_above).alias("alerted"))
             for entity, shares, key, name in (("brand", plan.brand_shares(), "manufacturer_id", "brand"),
                                               ("vendor", plan.vendor_shares(), "today_vendor_id", "vendor_name"))]
    return parts[0].unionByName(parts[1])


def price_alert_followup(spark: SparkSession, root: str, **params) -> DataFrame:
    """Which brands and vendors are newly, still or no longer alerted, compared with the alert before."""
    plan = PriceAlert.at(spark, root, **params)
    now = _entity_shares(plan)
    # The time of one commit.
    commits = plan.t.commits.where((F.col("table_name") == "product") & (F.col("version") == plan.versions.previous))
    made = commits.agg(F.max("committed_at").cast("string")).first()[0]
    _, before = known_versions(plan, F.lit(made).cast("timestamp")) if made else (None, None)
    if before is None:
        then = now.limit(0)
    else:
        then = _entity_shares(PriceAlert(plan.t, replace(plan.config, current_version=plan.versions.previous, previous_version=before)))
    key = ["domain", "entity", "id"]
    earlier = then.select(*key, *(F.col(c).alias(f"earlier_{c}") for c in ("name", "cost_up_share", "price_up_share", "alerted")))
    new, old = (F.coalesce(c, F.lit(False)) for c in ("alerted", "earlier_alerted"))
    status = F.when(new & old, "continuing").when(new, "new").otherwise("ended")
    return now.join(earlier, key, "full").where(new | old).select(
        *key, F.coalesce("name", "earlier_name").alias("name"), status.alias("status"), "cost_up_share", "earlier_cost_up_share",
        "price_up_share", "earlier_price_up_share")


def _shared_steps(plan: PriceAlert, folder: str) -> dict[str, DataFrame]:
    """What the alerts from this day on have in common, each written once: all but the diff and its summaries."""
    c, written = plan.config, {}
    for step, columns in (("brand_sales", BRAND_LINE_COLUMNS), ("vendor_sales", VENDOR_LINE_COLUMNS)):
        lines = trailing_sales(plan.t.sales, c.as_of, c.days, c.order_type, ["order_date", "order_type", *columns])
        written[step] = materialize(daily_sales(lines, columns[1]), f"{folder}/{step}")
    for step in ("parts", "vendor_sizes", "promo_entities", "brand_promo_end", "vendor_promo_end"):
        written[step] = materialize(getattr(plan, step)(), f"{folder}/{step}")
        plan.use(step, written[step])
    return written


def missed_days(spark: SparkSession, root: str, first_day: str, last_day: str, out_dir: str, **params) -> Iterator[tuple]:
    """Each day's alert as if run at 08:00 UTC: ``as_of, plan, current, previous``; no plan where a version is missing.

    The days share what doesn't depend on them, and those with equal versions share their diff.
    """
    start, end = date.fromisoformat(first_day), date.fromisoformat(last_day)
    tables, shared, changes = Tables(spark, root), {}, {}
    for day in (start + timedelta(days=n) for n in range((end - start).days + 1)):
        as_of = datetime.combine(day, time(8))
        plan = PriceAlert(tables, PriceAlertConfig(**params, as_of=as_of.isoformat(sep=" ")))
        current, previous = known_versions(plan, ts_lit(as_of))
        if current is None or previous is None:
            yield as_of, None, current, previous
            continue
        plan = PriceAlert(plan.t, replace(plan.config, current_version=current, previous_version=previous))
        folder = run_folder(out_dir, "price_catchup", as_of)
        shared = shared or _shared_steps(plan, folder)
        for step, rows in shared.items():
            plan.use(step, rows)
        if (current, previous) not in changes:
            changes[current, previous] = materialize(plan.scoped(), f"{folder}/changes")
        plan.use("scoped", changes[current, previous])
        plan.use("brand_alerts", materialize(plan.brand_alerts(), f"{folder}/brands"))
        plan.use("vendor_alerts", materialize(plan.vendor_alerts(), f"{folder}/vendors"))
        yield as_of, plan, current, previous


def price_alert_catchup_job(spark: SparkSession, root: str, first_day: str = "2026-03-13", last_day: str = "2026-03-20",
                            out_dir: str | None = None, **params) -> DataFrame:
    """Make up the alerts of missed days, as if each had run at 08:00 UTC; a message goes out for days with alerts.

    A rerun replaces the messages of its days, and takes back those of days that have no alert any more.
    """
    out_dir = out_dir or default_out_dir(spark, root)
    rows = []
    for as_of, plan, current, previous in missed_days(spark, root, first_day, last_day, out_dir, **params):
        if plan is None:
            alerts, status = [0, 0], "no history"
            message = literal_frame(spark, [], "report string, audience string, subject string, to_list array<string>, cc_list array<string>, attachment_name string, body string")
        else:
            tables = [plan.brand_alerts(), plan.vendor_alerts()]
            alerts = [df.count() for df in tables]
            status, message = "message" if any(alerts) else "quiet", price_message(plan, *tables)
        replace_message(message, f"{out_dir}/outbox", "price", ts_lit(as_of))
        rows.append((as_of.date().isoformat(), current, previous, *alerts, status))
    return literal_frame(spark, rows, "day date, current_version bigint, previous_version bigint, brand_alerts bigint, vendor_alerts bigint, status string")

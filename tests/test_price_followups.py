"""Vendor switches, creeping rises, margins, alerts compared with the one before, and missed days."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from conftest import data_dir
from shelfwatch.functions.text import ts_lit
from shelfwatch.plans import price_alert, price_followups
from shelfwatch.plans.price_alert import PriceAlert
from shelfwatch.sources.sinks import read_outbox

SNAPSHOT = "id long, today_vendor_id long, today_cost double, today_price double, manufacturer_id long, mpn string"


def test_only_changed_vendors_are_paired(spark):
    frame = lambda rows: spark.createDataFrame([(*r, 7, "m") for r in rows], SNAPSHOT)
    current = frame([(1, 5, 12.0, 0.0), (1, 5, 12.0, 0.0), (2, 5, 1.0, 1.0), (2, 6, 2.0, 1.0), (3, None, 1.0, 1.0), (4, 8, 1.0, 1.0), (6, 1, 1.0, 1.0)])
    previous = frame([(1, 4, 10.0, 3.0), (1, 3, 0.0, None), (2, 5, 1.0, 9.0), (2, 7, 4.0, 1.0), (3, 1, 1.0, 1.0), (4, 8, 2.0, 2.0), (5, 1, 1.0, 1.0)])
    got = {(r["id"], r["previous_vendor_id"], r["current_vendor_id"], r["cost_pct"], r["price_pct"]) for r in price_followups.vendor_switches(current, previous).collect()}
    assert got == {(1, 4, 5, 20.0, -100.0), (1, 3, 5, 0.0, 0.0), (2, 7, 6, -50.0, 0.0)}


def test_rises_creep_without_a_large_step(spark):
    def part(mpn, costs):
        return [(7, mpn, 1, 1, v, c, 10.0) for v, values in enumerate(costs) for c in values]
    rows = [*part("creeps", [[100.0], [104.0, 200.0], [None], [0.0, 108.0]]), *part("jumps", [[100.0], [106.0]]), *part("steady", [[100.0], [104.0]]),
            *part("five", [[100.0], [105.0], [110.25]]), *part("once", [[100.0]]), (7, None, 1, 1, 0, 1.0, 1.0), (7, None, 1, 1, 1, 1.04, 1.0), (7, None, 1, 1, 2, 1.08, 1.0)]
    df = spark.createDataFrame(rows, "manufacturer_id long, mpn string, today_vendor_id long, original_vendor_id long, version long, today_cost double, today_price double")
    got = {r["mpn"]: (r["metric"], r["from_version"], r["to_version"], r["first_value"], r["last_value"], r["total_pct"], r["largest_step_pct"])
           for r in price_followups.creeping_rises(df).collect()}
    assert got == {"creeps": ("cost", 0, 3, 100.0, 108.0, 8.0, 4.0), "five": ("cost", 0, 2, 100.0, 110.25, 10.25, 5.0)}


def test_margins_fall_where_a_cost_rise_is_not_passed_on(spark):
    rows = price_followups.margin_losses(spark, data_dir("sf0.01")).collect()
    assert rows and all(r["cost_pct"] > max(0, r["price_pct"]) for r in rows)
    assert [r["gross"] for r in rows] == sorted((r["gross"] for r in rows), reverse=True)
    for r in rows:
        assert r["current_margin"] == pytest.approx(100 - 100 * r["current_cost"] / r["current_price"])


def test_followup_compares_two_reports(spark):
    root = data_dir("sf0.01")
    plan = PriceAlert.at(spark, root)
    assert price_followups.known_versions(plan, ts_lit("2026-03-20 08:00:00")) == (plan.versions.current, plan.versions.previous)
    reports = [PriceAlert.at(spark, root, current_version=c, previous_version=p) for c, p in ((10, 7), (7, 5))]
    now, then = ({("brand", r["manufacturer_id"]) for r in p.brand_alerts().collect()} | {("vendor", r["today_vendor_id"]) for r in p.vendor_alerts().collect()}
                 for p in reports)
    got = {(r["entity"], r["id"]): r["status"] for r in price_followups.price_alert_followup(spark, root).collect()}
    assert got == {k: "continuing" if k in now & then else "new" if k in now else "ended" for k in now | then}


def test_missed_days_are_made_up(spark, scratch):
    root = data_dir("sf0.001")
    for _ in range(2):
        days = price_followups.price_alert_catchup_job(spark, root, "2026-03-12", "2026-03-14", out_dir=scratch).collect()
    assert [r["day"] for r in days] == [date(2026, 3, d) for d in (12, 13, 14)]
    assert [(r["status"], r["previous_version"]) for r in days[:2]] == [("no history", None)] * 2 and days[2]["previous_version"] is not None
    sent = {r["as_of"].date() for r in read_outbox(spark, f"{scratch}/outbox").collect()}
    assert sent == {r["day"] for r in days if r["status"] == "message"}


def test_missed_days_share_diffs_and_the_live_catalog(spark, scratch, monkeypatch):
    root, calls = data_dir("sf0.01"), []
    for name in ("snapshot_diff", "newest_version"):
        monkeypatch.setattr(price_alert, name, lambda *args, name=name, call=getattr(price_alert, name): calls.append(name) or call(*args))
    days = list(price_followups.missed_days(spark, root, "2026-03-18", "2026-03-20", scratch))
    assert [day[2:] for day in days] == [(7, 5), (10, 7), (10, 7)]
    assert sorted(calls) == ["newest_version", "snapshot_diff", "snapshot_diff"]
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    for as_of, plan, current, previous in days:
        alone = PriceAlert.at(spark, root, as_of=str(as_of), current_version=current, previous_version=previous)
        assert rows(plan.brand_alerts()) == rows(alone.brand_alerts()) != []
        assert rows(plan.vendor_alerts()) == rows(alone.vendor_alerts())

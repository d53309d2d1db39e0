"""Exported price alerts loaded back into a typed history."""

from datetime import date, datetime

from conftest import data_dir
from shelfwatch.plans import past_reports
from shelfwatch.plans.jobs import titled_columns
from shelfwatch.sources.sinks import write_dataset

EARLY, LATE = datetime(2024, 3, 1, 8), datetime(2024, 3, 2, 8)


def export(spark, folder, brands, vendors=()):
    """Tables as the export writes them, with made-up rows."""
    for entity, rows in (("brand", brands), ("vendor", vendors)):
        titles = titled_columns(past_reports.EXPORTED, entity).values()
        write_dataset(spark.createDataFrame(list(rows), ", ".join(f"`{t}` string" for t in titles)), f"{folder}/{entity}", "csv")
    return folder


def test_texts_become_values_again(spark, scratch):
    good = ("shop.example", "Yes", "7", " two\nlines, \"quoted\" ", "12", "3", "25.00%", "2", "16.67%", "2024-04-01")
    sparse = ("", "No", "8", "", "5", "5", "100.00%", "", "", "-")
    broken = [("s", "No", "8x", "n", "5", "5", "1.00%", "5", "1.00%", "-"), ("s", "No", "8", "n", "5", "5", "1.00", "5", "1.00%", "-"),
              ("s", "No", "8", "n", "5.0", "5", "1.00%", "5", "1.00%", "-"), ("s", "No", "8", "n", "5", "5", "1.00%", "5", "1.00%", "2024-02-30")]
    folder = export(spark, f"{scratch}/a", [good, sparse, *broken], [good])
    got = {tuple(r) for r in past_reports.load_exports(spark, {EARLY: folder}, scratch).collect()}
    typed = ("shop.example", "Yes", 7, " two\nlines, \"quoted\" ", 12, 3, 25.0, 2, 16.67, date(2024, 4, 1))
    assert got == {(EARLY, "brand", *typed), (EARLY, "vendor", *typed), (EARLY, "brand", None, "No", 8, None, 5, 5, 100.0, None, None, None)}
    assert {tuple(r) for r in past_reports.unreadable_rows(spark, scratch).collect()} == {(EARLY, "brand", *b) for b in broken}


def test_loading_again_replaces_a_report(spark, scratch):
    row = lambda name, count: ("s", "No", "1", name, count, "1", "50.00%", "1", "50.00%", "-")
    first = export(spark, f"{scratch}/a", [row("a", "2"), row("b", "many")])
    past_reports.load_exports(spark, {EARLY: first, LATE: first}, scratch)
    names = lambda rows: sorted((r["as_of"], r["name"]) for r in rows.collect())
    again = past_reports.load_exports(spark, {LATE: export(spark, f"{scratch}/b", [row("c", "2")])}, scratch)
    assert names(again) == [(EARLY, "a"), (LATE, "c")]
    assert names(past_reports.unreadable_rows(spark, scratch)) == [(EARLY, "b")]
    assert names(past_reports.load_exports(spark, {EARLY: export(spark, f"{scratch}/c", [])}, scratch)) == [(LATE, "c")]
    assert names(past_reports.unreadable_rows(spark, scratch)) == []


def test_history_equals_the_alerts_of_each_day(spark, scratch):
    root = data_dir("sf0.001")
    rows = past_reports.past_report_load(spark, root, first_day="2026-03-14", last_day="2026-03-15", out_dir=scratch).collect()
    wanted = set()
    for as_of, plan, *_ in past_reports.missed_days(spark, root, "2026-03-14", "2026-03-15", f"{scratch}/again"):
        for entity, alerts, key, name in (("brand", plan.brand_alerts(), "manufacturer_id", "brand"), ("vendor", plan.vendor_alerts(), "today_vendor_id", "vendor_name")):
            wanted |= {(as_of, entity, r["domain"], r["top_flag"], r[key], r[name] or None, r["total_mpn"], r["cost_up_share"], r["price_up_share"]) for r in alerts.collect()}
    assert {(r["as_of"], r["entity"], r["domain"], r["top_flag"], r["id"], r["name"], r["total_mpn"], r["cost_up_share"], r["price_up_share"]) for r in rows} == wanted
    assert wanted and len(rows) == len(wanted)

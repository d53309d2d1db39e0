"""Sinks, messages, jobs and the streaming job: round trips, gating and reruns."""

import os

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from shelfwatch.functions.text import ts_lit
from shelfwatch.plans import jobs, loads, messages
from shelfwatch.plans.price_alert import PriceAlert
from shelfwatch.sources.sinks import read_dataset, read_outbox, sheet_path, upsert_outbox, write_sheets
from shelfwatch.sources.tables import SCHEMAS, Tables, table_path
from shelfwatch.sources.versions import InsufficientHistory


def test_sheet_export_round_trip_and_rerun(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    empty = spark.createDataFrame([], "id bigint, name string")
    for fmt in ("parquet", "csv"):
        for _ in range(2):
            manifest = write_sheets({"Some sheet": df, "Empty": empty}, scratch, "rep", fmt)
            got = {(r["sheet"], r["rows"], r["columns"]) for r in manifest.collect()}
            assert got == {("Some sheet", 2, 2), ("Empty", 0, 2)}


def test_text_sheets_keep_values(spark, scratch):
    rows = [(1, "two\nlines"), (2, ""), (3, None), (4, ' "quoted", and blanks '), (5, "back\\slash")]
    df = spark.createDataFrame(rows, "id bigint, name string")
    write_sheets({"Names": df}, scratch, "rep", "csv")
    back = read_dataset(spark, sheet_path(scratch, "rep", "Names"), df.schema, "csv")
    assert sorted(map(tuple, back.collect())) == rows


def test_messages_within_a_second_are_kept_apart(spark, scratch):
    for part in ("", ".250000", ".500000"):
        out = upsert_outbox(_message(spark, "price", "all", f"2026-03-20 08:00:00{part}", f"at {part}"), scratch + "/outbox")
    assert out.count() == 3
    assert jobs.run_folder("x", "price", "2026-03-20 08:00:00.5") != jobs.run_folder("x", "price", "2026-03-20 08:00:00")


def _message(spark, report, audience, as_of, subject):
    return spark.createDataFrame(
        [(report, audience, subject, ["a@x.example"], [], None, "<p>body</p>")],
        "report string, audience string, subject string, to_list array<string>, cc_list array<string>, "
        "attachment_name string, body string").withColumn("as_of", ts_lit(as_of))


def test_outbox_merge_is_idempotent_and_keyed(spark, scratch):
    path = scratch + "/outbox"
    assert read_outbox(spark, path).count() == 0
    first = _message(spark, "price", "all", "2026-03-20 08:00:00", "v1").unionByName(
        _message(spark, "cc", "US", "2026-03-20 14:00:00", "cc1"))
    once = sorted(map(tuple, upsert_outbox(first, path).collect()), key=repr)
    twice = sorted(map(tuple, upsert_outbox(first, path).collect()), key=repr)
    assert once == twice and len(once) == 2
    upsert_outbox(_message(spark, "price", "all", "2026-03-20 08:00:00", "v2"), path)
    upsert_outbox(_message(spark, "price", "all", "2026-03-20 08:00:00", "v2").limit(0), path)
    rows = {(r["report"], r["audience"]): r["subject"] for r in read_outbox(spark, path).collect()}
    assert rows == {("price", "all"): "v2", ("cc", "US"): "cc1"}


def test_gate_sends_nothing_for_two_empty_alert_sets(spark):
    plan = PriceAlert(Tables(spark, data_dir("sf0.001")))
    shares = plan.brand_shares()
    empty = shares.limit(0)
    assert messages.price_message(plan, empty, plan.vendor_shares().limit(0)).count() == 0
    one = messages.price_message(plan, shares.limit(1), plan.vendor_shares().limit(0)).collect()
    assert len(one) == 1 and one[0]["subject"].startswith("Daily Price & Cost changes - ")


def test_html_escapes_values(spark):
    # A made-up brand name carrying markup.
    alerts = spark.createDataFrame(
        [("shop", "Yes", 1, "<script>&", 10, 1, 10.0, 1, 10.0, None)],
        "domain string, top_flag string, manufacturer_id bigint, brand string, total_mpn bigint, "
        "cost_up_count bigint, cost_up_share double, price_up_count bigint, price_up_share double, "
        "last_promo_end timestamp")
    html = messages.price_alert_table(alerts, "brand").first()["table_html"]
    assert "&lt;script&gt;&amp;" in html and "<script>" not in html
    assert '<span style="color:red">10.00%</span>' in html and '<span style="color:green">Yes</span>' in html


def test_jobs_write_sheets_and_messages(spark, scratch):
    root = data_dir("sf0.001")
    price = {r["sheet"]: r for r in jobs.price_alert_job(spark, root, out_dir=scratch).collect()}
    assert len(price) == 6
    assert price["Brand alerts"]["rows"] == PriceAlert.at(spark, root).brand_alerts().count()
    assert {(r["current_version"], r["previous_version"]) for r in price.values()} == {(10, 7)}
    inv = jobs.inventory_alert_job(spark, root, out_dir=scratch).collect()
    assert len(inv) == 6 and {r["shipping_current_version"] for r in inv} == {4}
    cc = jobs.cc_report_job(spark, root, out_dir=scratch).collect()
    assert len(cc) == 18 and all(r["rows"] >= 1 for r in cc if r["section"] == "leaderboard")
    jobs.price_alert_job(spark, root, out_dir=scratch)
    out = read_outbox(spark, scratch + "/outbox").collect()
    gate = {r["report"]: r["send"] for r in messages.report_gate(spark, root).collect()}
    expected = [("cc", "US"), ("cc", "EU"), ("cc", "UA")]
    expected += [(report, "all") for report in ("price", "inventory") if gate[report]]
    assert sorted((r["report"], r["audience"]) for r in out) == sorted(expected)


def test_job_fails_clearly_without_history(spark, scratch):
    root = scratch + "/tables"
    os.makedirs(root)
    src = data_dir("sf0.001")
    for name in SCHEMAS:
        if name != "table_commits":
            os.symlink(table_path(src, name), table_path(root, name))
    one = Tables(spark, src).commits.where((F.col("table_name") != "product") | (F.col("version") <= 1))
    one.write.parquet(table_path(root, "table_commits"))
    with pytest.raises(InsufficientHistory):
        jobs.price_alert_job(spark, root, out_dir=scratch + "/out")
    assert not os.path.exists(scratch + "/out/price")


def test_loads_leave_one_row_per_key_on_rerun(spark, scratch):
    root = data_dir("odd")
    for _ in range(2):
        lines = loads.revenue_lines_load(spark, root, target=scratch + "/lines")
        assert lines.count() == lines.select("line_id").distinct().count()
    acts = loads.agent_activity_load(spark, root, target=scratch + "/acts")
    assert acts.count() == Tables(spark, root).activity.select("activity_id").distinct().count()


def test_approximate_catalog_size_is_within_bounds(spark):
    from shelfwatch.plans import catalog
    root = data_dir("sf0.01")
    exact = {r["manufacturer_id"]: r["total_mpn"] for r in catalog.catalog_size_by_brand(spark, root).collect()}
    est = {r["manufacturer_id"]: r["est_mpn"] for r in catalog.approx_catalog_size_by_brand(spark, root).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] if exact[k] else est[k] for k in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_top_brands_are_within_bounds(spark):
    from shelfwatch.plans import catalog
    root = data_dir("sf0.01")
    exact = catalog.revenue_by_brand_name(spark, root).collect()
    grosses = sorted((float(r["gross"]) for r in exact if r["gross"] is not None), reverse=True)
    total = sum(g for g in grosses if g > 0)
    g_n = grosses[19]
    est = catalog.approx_top_brands_by_revenue(spark, root).collect()
    by_key = {(r["manufacturer_id"], r["brand"]): float(r["gross"]) for r in exact if r["gross"] is not None}
    picked = {(r["manufacturer_id"], r["brand"]) for r in est}
    for key, g in by_key.items():
        if g > g_n + 0.01 * total:
            assert key in picked
        if g < g_n - 0.01 * total:
            assert key not in picked
    assert all(abs(r["est_gross"] - by_key[(r["manufacturer_id"], r["brand"])]) <= 0.01 * total for r in est)


def test_report_gate_counts_the_alert_sets(spark):
    from shelfwatch.plans.inventory_alert import InventoryAlert
    root = data_dir("odd")
    gate = {r["report"]: r for r in messages.report_gate(spark, root).collect()}
    price, inv = PriceAlert.at(spark, root), InventoryAlert.at(spark, root)
    assert (gate["price"]["brand_rows"], gate["price"]["vendor_rows"]) == (
        price.brand_alerts().count(), price.vendor_alerts().count())
    assert (gate["inventory"]["brand_rows"], gate["inventory"]["vendor_rows"]) == (
        inv.brand_alerts().count(), inv.vendor_alerts().count())
    assert all(r["send"] == (r["brand_rows"] + r["vendor_rows"] > 0) for r in gate.values())


def test_alert_html_tables_hold_one_row_per_alert(spark):
    root = data_dir("odd")
    tables = {(r["report"], r["section"]): r for r in messages.alert_html_tables(spark, root).collect()}
    assert set(tables) == {("price", "brand"), ("price", "vendor"), ("inventory", "brand"), ("inventory", "vendor")}
    for row in tables.values():
        assert row["html"].count("<tr>") == row["rows"] + 1


def test_sheet_export_manifest_matches_the_sheets(spark, scratch):
    root = data_dir("odd")
    manifest = {r["sheet"]: r["rows"] for r in jobs.report_sheet_export(spark, root, folder=scratch).collect()}
    sheets = PriceAlert.at(spark, root).sheets()
    assert manifest == {name: df.count() for name, df in sheets.items()}


def test_outbox_query_is_idempotent(spark, scratch):
    root = data_dir("sf0.001")
    once = sorted(map(tuple, jobs.outbox_upsert(spark, root, outbox_path=scratch + "/ob").collect()), key=repr)
    twice = sorted(map(tuple, jobs.outbox_upsert(spark, root, outbox_path=scratch + "/ob").collect()), key=repr)
    assert once == twice
    assert {(r[0], r[1]) for r in once} >= {("cc", "US"), ("cc", "EU"), ("cc", "UA")}


def test_command_line_runs_a_job(spark, scratch, capsys):
    from shelfwatch.__main__ import JOBS
    assert set(JOBS) == {"price-alert", "inventory-alert", "cc-report", "cc-team-report"}
    manifest = JOBS["cc-report"](spark, data_dir("sf0.001"), out_dir=scratch)
    assert manifest.count() == 18
    assert os.path.isdir(os.path.join(scratch, "outbox"))

"""Histories of snapshots, spelling of part numbers and category sheets, on hand-made rows."""

from datetime import datetime

from pyspark.sql import functions as F

from shelfwatch.operators import history
from shelfwatch.operators.scope import misspelled_parts, scope_to_domain
from shelfwatch.operators.summaries import increase_counts
from shelfwatch.plans import backfill, inventory_alert
from shelfwatch.sources.tables import SCHEMAS, table_path

PRODUCT = "version long, id long, today_vendor_id long, total_quantity long, today_cost double, today_price double, forsale string, mpn string, manufacturer_id long"


def products(spark, rows):
    """Rows of (version, id, quantity); all else is alike."""
    return spark.createDataFrame([(v, i, None, q, 1.0, None, "yes", f"m{i}", 7) for v, i, q in rows], PRODUCT)


def commits(spark, versions):
    return spark.createDataFrame([(t, v, datetime(2024, 1, 1 + v), "MERGE") for v in versions for t in ("product", "shipping")],
                                 SCHEMAS["table_commits"])


def test_states_that_return_have_a_run_each(spark):
    # Version 5 is absent, so 3 and 8 follow each other; product 1 vanishes in 8 and returns in 9.
    rows = [(0, 1, 5), (3, 1, 5), (3, 1, 5), (9, 1, 5), (0, 2, None), (3, 2, 4), (8, 2, None), (9, 2, None), (8, 3, 1), (8, 3, 2)]
    df = products(spark, rows)
    got = history.change_history(df, commits(spark, [0, 3, 5, 8])).collect()
    day = lambda v: datetime(2024, 1, 1 + v)
    assert {(r["id"], r["total_quantity"], r["from_version"], r["to_version"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got} == {
        (1, 5, 0, 3, day(0), day(8), False), (1, 5, 9, 9, None, None, True),
        (2, None, 0, 0, day(0), day(3), False), (2, 4, 3, 3, day(3), day(8), False), (2, None, 8, 9, day(8), None, True),
        (3, 1, 8, 8, day(8), None, False), (3, 2, 8, 8, day(8), None, False)}
    assert len(got) == 7
    repeated = sorted((v, r["id"], str(r["total_quantity"])) for r in got for v in (0, 3, 8, 9) if r["from_version"] <= v <= r["to_version"])
    assert repeated == sorted((v, i, str(q)) for v, i, q in set(rows))


def test_sizes_are_the_same_however_versions_arrive(spark, scratch):
    rows = [(v, i, 1) for v in range(4) for i in range(100 * v, 100 * v + 300)]
    all_at_once = history.catalog_sizes(history.store_size_sketches(products(spark, rows), scratch + "/once")).collect()
    for newest in (1, 1, 3):
        sketches = history.store_size_sketches(products(spark, rows).where(F.col("version") <= newest), scratch + "/steps")
    assert sorted(history.catalog_sizes(sketches).collect()) == sorted(all_at_once)
    for r in all_at_once:
        assert abs(r["est_mpn"] - 300) <= 15 and abs(r["est_ever"] - (300 + 100 * r["version"])) <= 0.05 * (300 + 100 * r["version"])


def test_stored_versions_are_not_read_again(spark, scratch):
    history.store_size_sketches(products(spark, [(0, 1, 1), (0, 2, 1)]), scratch + "/s")
    # The old version now holds other parts, which nothing looks at.
    sketches = history.store_size_sketches(products(spark, [(0, 3, 1), (1, None, 1)]).withColumn("mpn", F.when(F.col("id").isNotNull(), "x")), scratch + "/s")
    assert {(r["version"], r["est_mpn"], r["est_ever"]) for r in history.catalog_sizes(sketches).collect()} == {(0, 2.0, 2.0), (1, 0.0, 2.0)}


def test_spelling_ignores_outer_blanks_and_ascii_case_only(spark):
    parts = spark.createDataFrame([(1, "Ab-1"), (1, " ab-1"), (1, "A b-1"), (1, "É2"), (1, "exact"), (2, "AB-1"), (None, "AB-1"), (1, None), (1, "Ab-1")],
                                  "manufacturer_id long, mpn string")
    listed = spark.createDataFrame([(1, "AB-1 ", "s"), (1, "ab-1", "s"), (1, "é2", "s"), (1, "exact", "s"), (1, "EXACT", "s"), (1, "\tAb-1", "s")],
                                   "manufacturer_id long, mpn string, domain string")
    got = {(r["manufacturer_id"], r["mpn"], r["sku"]) for r in misspelled_parts(parts, listed).collect()}
    assert got == {(1, mpn, sku) for mpn in ("Ab-1", " ab-1") for sku in ("AB-1 ", "ab-1")}


def test_products_with_shipping_need_no_earlier_versions(spark, scratch):
    tables = {
        "table_commits": [("product", 3, datetime(2024, 1, 1), "MERGE")],
        "product_versions": [(3, 1, 7, "m", 1, 1, 5, 2.0, 1.0, 5, 4, 1.0, 2.0, "yes")],
        "shipping_versions": [(9, 5, 1, 3.5, 2.5, 1)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(scratch, name))
    row = inventory_alert.products_with_shipping(spark, scratch, shipping_current=9).first()
    assert (row["id"], row["shipping_price"], row["shipping_cost"]) == (1, 3.5, 2.5)


def test_history_keeps_whole_rows_only_of_parts_that_rose(spark):
    row = lambda part, id, cost_pct, price_pct=0.0: (1, 0, id, 7, part, "Brand", 3, cost_pct, 1, price_pct, 1)
    rows = [row("still", 1, 0.0), row("still", 2, 5.0), row("still", 3, None), row("up", 4, 6.0), row("up", 4, 6.0), row("up", 5, 6.0), row("dearer", 6, None, 9.0)]
    diff = spark.createDataFrame(rows, "current_version long, previous_version long, id long, manufacturer_id long, mpn string, brand string, "
                                       "current_quantity long, cost_pct double, cost_mark int, price_pct double, price_mark int")
    parts = diff.select("manufacturer_id", "mpn").distinct()
    scoped = scope_to_domain(backfill._counted_rows(diff, 5.0), parts, spread_by=["mpn"])
    assert sorted(r["mpn"] for r in scoped.collect()) == ["dearer", "still", "up", "up"]
    counts = [increase_counts(df, ["manufacturer_id"]).collect() for df in (scoped, scope_to_domain(diff, parts))]
    assert counts[0] == counts[1] == [(7, 3, 2, 1)]

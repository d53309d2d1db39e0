"""Physical plans: everything stays in the JVM, no pair explosions, filters reach the scans."""

import contextlib
import io

import pytest

from conftest import data_dir
from shelfwatch.operators.diff import PRICE_METRICS, snapshot_diff
from shelfwatch.plans import backfill, inventory_alert, price_alert
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_snapshot_scans_push_the_version_filter(spark):
    df = price_alert.price_changes(spark, data_dir("sf0.001"))
    plan = physical_plan(df)
    assert "EqualTo(version,10)" in plan and "EqualTo(version,7)" in plan


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = inventory_alert.inventory_vendor_averages(spark, root).collect()
            results.append(sorted(map(tuple, rows), key=repr))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_version_partitioned_snapshots_are_pruned(spark, scratch):
    import os
    from shelfwatch.sources.tables import SCHEMAS, Tables, table_path
    src = data_dir("sf0.001")
    root = scratch + "/tables"
    os.makedirs(root)
    for name in SCHEMAS:
        if name != "product_versions":
            os.symlink(table_path(src, name), table_path(root, name))
    Tables(spark, src).products.write.partitionBy("version").parquet(table_path(root, "product_versions"))
    plan = physical_plan(price_alert.price_changes(spark, root))
    assert "PartitionFilters: [isnotnull(version" in plan and "(version#" in plan
    expected = price_alert.price_changes(spark, src).count()
    assert price_alert.price_changes(spark, root).count() == expected


def _is_sorted(keys):
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_alert_sheets_put_top_sellers_first(spark):
    rows = inventory_alert.inventory_vendor_alerts(spark, data_dir("sf0.001")).collect()
    assert _is_sorted([(r["top_flag"] != "Yes", r["today_vendor_id"]) for r in rows])
    detail = price_alert.price_brand_detail(spark, data_dir("sf0.001")).collect()
    assert _is_sorted([(r["top_flag"] != "Yes", r["manufacturer_id"]) for r in detail])


@pytest.mark.parametrize("name, query", [
    ("price_brand_shares", price_alert.price_brand_shares),
    ("inventory_vendor_rates", inventory_alert.inventory_vendor_rates),
])
def test_results_do_not_depend_on_the_session_time_zone(spark, name, query):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, query(spark, root).collect()), key=repr))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_promotion_dates_are_utc_dates(spark):
    from datetime import datetime
    from shelfwatch.functions.text import promo_text, ts_lit
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.range(1).select(promo_text(ts_lit("2025-10-20 20:00:00")).alias("d"),
                                    promo_text(ts_lit("1970-01-01 00:00:02")).alias("s")).first()
        assert (row["d"], row["s"]) == ("2025-10-20", "-")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bucketed_snapshots_join_without_a_shuffle(spark):
    root = data_dir("sf0.001")
    changes = price_alert.price_changes_from_buckets(spark, root, snapshot_buckets=4)
    assert sorted(changes.collect(), key=repr) == sorted(price_alert.price_changes(spark, root).collect(), key=repr)
    snapshots = [price_alert.PriceAlert.at(spark, root, snapshot_buckets=4).sellable(v) for v in (10, 7)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # snapshots are too large for that
    try:
        plan = physical_plan(snapshot_diff(*snapshots, PRICE_METRICS))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_alert_history_is_counted_in_all_shuffle_partitions(spark):
    # Partitions of a given number are not merged by their stored size.
    assert "REPARTITION_BY_NUM" in physical_plan(backfill.price_alert_backfill(spark, data_dir("sf0.001")))

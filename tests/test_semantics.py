"""Hand-computed cases for the rules every report depends on, on tiny tables built here."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import exact_ratio, pct_change, change_mark, ratio_if_positive
from shelfwatch.functions.text import html_escape, pct_text, pct_value, promo_text, report_stamp
from shelfwatch.sources.sinks import register_views
from shelfwatch.operators import catalog as cat
from shelfwatch.operators.diff import PRICE_METRICS, snapshot_diff
from shelfwatch.operators.ranking import flag_top, top_by_revenue
from shelfwatch.operators.scope import domain_parts, scope_to_domain
from shelfwatch.operators.summaries import alert_order, both_shares_above, increase_counts, with_shares
from shelfwatch.sources.versions import baseline_by_gap, baseline_by_lookback, recent_commits

T0 = datetime(2024, 1, 30, 6, 0, 0)
COMMIT_SCHEMA = "table_name string, version bigint, committed_at timestamp, operation string"


def commits(spark, ages, op="MERGE", table="product"):
    """Commits at the given ages (timedelta before T0); the newest gets the largest version."""
    rows = [(table, len(ages) - i, T0 - age, op) for i, age in enumerate(sorted(ages))]
    return spark.createDataFrame(rows, COMMIT_SCHEMA)


def age_of(commit_df, version):
    row = commit_df.where(F.col("version") == version).first()
    return T0 - row["committed_at"]


H = timedelta(hours=1)
M = timedelta(minutes=1)
S = timedelta(seconds=1)


@pytest.mark.parametrize("ages, expected", [
    ([0 * H, 12 * H, 24 * H, 36 * H], 24 * H),
    ([0 * H, 23 * H + 50 * M, 24 * H], 23 * H + 50 * M),
    ([0 * H, 23 * H + 45 * M, 24 * H], 24 * H),
    ([0 * H, 23 * H, 25 * H], 23 * H),
    ([0 * H, 10 * M], 0 * H),
    ([i * H for i in range(30)], 19 * H),
])
def test_lookback_baseline(spark, ages, expected):
    c = commits(spark, ages)
    row = baseline_by_lookback(c).first()
    assert row["current_version"] == len(ages)
    assert age_of(c, row["previous_version"]) == expected


def test_lookback_baseline_needs_two_commits(spark):
    row = baseline_by_lookback(commits(spark, [0 * H])).first()
    assert row["previous_version"] is None


@pytest.mark.parametrize("ages, expected", [
    ([0 * S, 3599 * S, 2 * H], 2 * H),
    ([0 * S, 3600 * S, 2 * H], 3600 * S),
    ([0 * S, 10 * M], None),
])
def test_gap_baseline(spark, ages, expected):
    c = commits(spark, ages)
    row = baseline_by_gap(c, {"product": "MERGE"}).first()
    if expected is None:
        assert row["previous_version"] is None
    else:
        assert age_of(c, row["previous_version"]) == expected


def test_recent_commits_ranks_from_newest_and_caps(spark):
    c = commits(spark, [i * H for i in range(5)]).unionByName(commits(spark, [0 * H], op="OPTIMIZE"))
    rows = recent_commits(c, "MERGE", 3).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [0, 1, 2]
    assert [r["version"] for r in rows] == [5, 4, 3]


def test_percent_change_and_marks(spark):
    df = spark.createDataFrame(
        [(110.0, 100.0), (0.0, 100.0), (4.0, 3.0), (5.0, 0.0), (5.0, None), (None, 5.0), (100001.0, 100000.0)],
        "cur double, prev double")
    rows = df.select(pct_change("cur", "prev").alias("p")).select("p", change_mark("p").alias("m")).collect()
    assert [r["p"] for r in rows] == [10.0, -100.0, 33.33, 0.0, 0.0, 0.0, 0.0]
    assert [r["m"] for r in rows] == [1, 1, 1, 0, 0, 0, 0]


def test_exact_ratios_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 160), (1, 32), (-1, 32), (2, 3), (1, 0), (None, 4)], "n long, d long")
    rows = df.select(exact_ratio("n", "d", times=100).alias("r"), ratio_if_positive("n", "d", times=100).alias("z")).collect()
    assert [r["r"] for r in rows] == [0.63, 3.13, -3.13, 66.67, None, None]
    assert [r["z"] for r in rows] == [0.63, 3.13, -3.13, 66.67, 0.0, 0.0]


PRODUCT = ("id bigint, manufacturer_id bigint, mpn string, ptype_id bigint, ptype_group_id bigint, "
           "original_vendor_id bigint, original_price double, original_cost double, today_vendor_id bigint, "
           "total_quantity bigint, today_cost double, today_price double, forsale string")


def product(id_, brand, mpn, vendor, qty=5, cost=10.0, price=20.0, forsale="yes", orig_vendor=None):
    return (id_, brand, mpn, 1, 1, orig_vendor if orig_vendor is not None else vendor, price, cost, vendor,
            qty, cost, price, forsale)


def test_diff_drops_switched_null_and_unsellable_rows(spark):
    prev = spark.createDataFrame([product(1, 7, "A", 1), product(2, 7, None, 1), product(3, 7, "C", 1),
                                  product(4, 7, "D", 1)], PRODUCT)
    cur = spark.createDataFrame([product(1, 7, "A", 2, orig_vendor=1), product(2, 7, None, 1),
                                 product(3, 7, "C", 1, forsale=None), product(4, 7, "D", 1, cost=11.0)], PRODUCT)
    d = snapshot_diff(cat.sellable(cur), cat.sellable(prev), PRICE_METRICS).collect()
    assert [(r["id"], r["cost_pct"], r["cost_mark"]) for r in d] == [(4, 10.0, 1)]


def test_diff_multiplies_repeated_keys(spark):
    side = spark.createDataFrame([product(1, 7, "A", 1), product(2, 7, "A", 1)], PRODUCT)
    assert snapshot_diff(side, side, PRICE_METRICS).count() == 4


def test_self_diff_of_unique_keys_has_no_marks(spark):
    side = spark.createDataFrame([product(i, i % 3, f"M{i}", i % 4, cost=1.0 + i) for i in range(50)], PRODUCT)
    d = snapshot_diff(side, side, PRICE_METRICS)
    assert d.count() == 50
    assert d.where((F.col("cost_mark") + F.col("price_mark")) > 0).count() == 0


def test_domain_scope_counts_a_part_once(spark):
    fit = spark.createDataFrame([(1, "A", 7, v) for v in (10, 11, 12)] + [(2, "a", 7, 10)],
                                "catalog_product_id bigint, sku string, manufacturer_id bigint, vehicle_id bigint")
    dom = spark.createDataFrame([(10, "shop"), (11, "shop"), (12, "shop"), (12, "SHOP")],
                                "catalog_vehicle_id bigint, domain string")
    parts = domain_parts(fit, dom, "shop")
    assert sorted((r["manufacturer_id"], r["mpn"]) for r in parts.collect()) == [(7, "A"), (7, "a")]
    side = spark.createDataFrame([product(1, 7, "A", 1)], PRODUCT)
    scoped = scope_to_domain(snapshot_diff(side, side, PRICE_METRICS), parts, "shop")
    assert scoped.count() == 1


def test_top_ranking_keeps_sales_names_apart(spark):
    rev = spark.createDataFrame([(1, "X one", 60.0), (1, "X two", 60.0), (2, "Y", 100.0)],
                                "vendor_id bigint, vendor string, gross double")
    top = top_by_revenue(rev, "vendor_id", "vendor", 1).collect()
    assert [(r["rank"], r["vendor_id"]) for r in top] == [(1, 2)]


def test_top_flag_ignores_null_members(spark):
    top = spark.createDataFrame([(1,), (None,)], "manufacturer_id bigint")
    df = spark.createDataFrame([(1,), (2,)], "manufacturer_id bigint")
    rows = flag_top(df, "manufacturer_id", top, "manufacturer_id").orderBy("manufacturer_id").collect()
    assert [r["top_flag"] for r in rows] == ["Yes", "No"]


def test_share_counts_rows_over_distinct_part_numbers(spark):
    scoped = spark.createDataFrame([("s", 7, "b", "A", 6.0, 0.0), ("s", 7, "b", "A", 7.0, 6.0)],
                                   "domain string, manufacturer_id bigint, brand string, mpn string, "
                                   "cost_pct double, price_pct double")
    row = with_shares(increase_counts(scoped, ["domain", "manufacturer_id", "brand"])).first()
    assert (row["total_mpn"], row["cost_up_share"], row["price_up_share"]) == (1, 200.0, 100.0)


def test_exactly_five_percent_is_not_counted(spark):
    scoped = spark.createDataFrame([("s", 7, "b", "A", 5.0, 5.01)],
                                   "domain string, manufacturer_id bigint, brand string, mpn string, "
                                   "cost_pct double, price_pct double")
    row = increase_counts(scoped, ["domain", "manufacturer_id", "brand"]).first()
    assert (row["cost_up_count"], row["price_up_count"]) == (0, 1)


def test_both_shares_must_pass(spark):
    df = spark.createDataFrame([(5.0, 5.0), (4.99, 50.0), (None, 50.0)], "cost_up_share double, price_up_share double")
    assert [r[0] for r in df.select(both_shares_above()).collect()] == [True, False, False]


def test_alert_order_puts_top_first(spark):
    df = spark.createDataFrame([("No", 1), ("Yes", 9), ("Yes", 2)], "top_flag string, id bigint")
    assert [r["id"] for r in alert_order(df, "id").collect()] == [2, 9, 1]


ACTIVITY = ("activity_id bigint, ts timestamp, agent_no string, agent_name string, team_no string, team_name string, "
            "supervisor_name string, site_region string, orders bigint, gross_revenue decimal(18,2), "
            "interactions bigint, loaded_at timestamp")


def activity(i, ts, orders, interactions, revenue, team="T1", region="US", agent="1"):
    from decimal import Decimal
    rev = None if revenue is None else Decimal(str(revenue))
    return (i, ts, agent, "Agent " + agent, team, "Team " + str(team), "Boss", region, orders, rev, interactions, ts)


def test_text_forms(spark):
    df = spark.createDataFrame([(12.5, None, "<b>&"), (-3.0, datetime(1970, 1, 1, 0, 0, 2), "a"),
                                (None, datetime(2025, 10, 20, 8, 0), None)], "v double, e timestamp, s string")
    rows = df.select(pct_text("v").alias("p"), promo_text("e").alias("d"), html_escape("s").alias("h")).collect()
    assert [r["p"] for r in rows] == ["12.50%", "-3.00%", ""]
    assert [r["d"] for r in rows] == ["-", "-", "2025-10-20"]
    assert rows[0]["h"] == "&lt;b&gt;&amp;"


def test_report_stamp():
    assert report_stamp("2024-01-30 03:59:59", hourly=True) == "01-29-2024 23:00:00"
    assert report_stamp("2026-03-20 08:00:00") == "03-20-2026 04:00:00"


def test_percent_text_round_trip(spark):
    df = spark.createDataFrame([(12.5,), (-3.0,), (0.004,)], "v double")
    back = df.select(pct_value(pct_text("v")).alias("b")).collect()
    assert [r["b"] for r in back] == [12.5, -3.0, 0.0]
    assert spark.createDataFrame([("n/a",)], "s string").select(pct_value("s")).first()[0] is None


def test_views_are_queryable_by_name(spark):
    register_views({"tiny_sheet": spark.createDataFrame([(1,), (2,)], "x long")})
    assert spark.sql("SELECT sum(x) FROM tiny_sheet").first()[0] == 3

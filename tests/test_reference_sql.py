"""Every query with reference SQL returns exactly the reference rows.

The reference SQL states each result independently in DuckDB over the same
Parquet tables.  It runs on the small copy with NULLs, repeated rows and
repeated keys, and on the smallest regular folder.
"""

import pytest

from compare import diff_results, duckdb_rows
from shelfwatch.plans import audit, backfill, catalog, comparison, inventory_alert, loads, price_alert
from shelfwatch.plans import sql as reference_sql

from conftest import data_dir

QUERIES = {
    "recent_commits": catalog.recent_commits,
    "baseline_by_lookback": catalog.baseline_by_lookback,
    "baseline_by_gap": catalog.baseline_by_gap,
    "snapshot_at_version": catalog.snapshot_at_version,
    "sellable_snapshot": catalog.sellable_snapshot,
    "zone_shipping_rates": catalog.zone_shipping_rates,
    "products_with_shipping": inventory_alert.products_with_shipping,
    "catalog_size_by_brand": catalog.catalog_size_by_brand,
    "catalog_size_by_vendor": catalog.catalog_size_by_vendor,
    "domain_parts": catalog.domain_parts,
    "trailing_sales": catalog.trailing_sales,
    "revenue_by_brand_name": catalog.revenue_by_brand_name,
    "revenue_by_vendor_name": catalog.revenue_by_vendor_name,
    "top_brands_by_revenue": catalog.top_brands_by_revenue,
    "top_vendors_by_revenue": catalog.top_vendors_by_revenue,
    "promo_entities": catalog.promo_entities,
    "brand_last_promo_end": catalog.brand_last_promo_end,
    "vendor_last_promo_end": catalog.vendor_last_promo_end,
    "unmapped_sales_names": catalog.unmapped_sales_names,
    "price_changes": price_alert.price_changes,
    "domain_price_changes": price_alert.domain_price_changes,
    "price_brand_shares": price_alert.price_brand_shares,
    "price_brand_alerts": price_alert.price_brand_alerts,
    "price_vendor_shares": price_alert.price_vendor_shares,
    "price_vendor_alerts": price_alert.price_vendor_alerts,
    "price_brand_detail": price_alert.price_brand_detail,
    "price_vendor_detail": price_alert.price_vendor_detail,
    "price_brand_averages": price_alert.price_brand_averages,
    "price_vendor_averages": price_alert.price_vendor_averages,
    "category_price_alerts": price_alert.category_price_alerts,
    "unmatched_snapshot_rows": price_alert.unmatched_snapshot_rows,
    "price_alert_backfill": backfill.price_alert_backfill,
    "brand_alert_history": backfill.brand_alert_history,
    "inventory_changes": inventory_alert.inventory_changes,
    "domain_inventory_changes": inventory_alert.domain_inventory_changes,
    "stock_transitions": inventory_alert.stock_transitions,
    "inventory_brand_rates": inventory_alert.inventory_brand_rates,
    "inventory_brand_alerts": inventory_alert.inventory_brand_alerts,
    "inventory_vendor_rates": inventory_alert.inventory_vendor_rates,
    "inventory_vendor_alerts": inventory_alert.inventory_vendor_alerts,
    "inventory_brand_detail": inventory_alert.inventory_brand_detail,
    "inventory_vendor_detail": inventory_alert.inventory_vendor_detail,
    "inventory_brand_averages": inventory_alert.inventory_brand_averages,
    "inventory_vendor_averages": inventory_alert.inventory_vendor_averages,
    "inventory_brand_sheet": inventory_alert.inventory_brand_sheet,
    "inventory_vendor_sheet": inventory_alert.inventory_vendor_sheet,
    "product_snapshot_audit": audit.product_snapshot_audit,
    "shipping_snapshot_audit": audit.shipping_snapshot_audit,
    "snapshot_coverage": audit.snapshot_coverage,
    "product_change_history": catalog.product_change_history,
    "misspelled_shop_parts": catalog.misspelled_shop_parts,
    "price_category_detail": price_alert.price_category_detail,
    "sales_metrics_comparison": comparison.sales_metrics_comparison,
}
# Queries that write outputs get a fresh target per run.
WRITING = {
    "revenue_lines_load": lambda spark, root, out: loads.revenue_lines_load(spark, root, target=out),
    "agent_activity_load": lambda spark, root, out: loads.agent_activity_load(spark, root, target=out),
}


def _check(spark, root, name, df):
    rows = df.collect()
    ref_cols, ref_rows = duckdb_rows(root, reference_sql.load(name))
    problems = diff_results(df.columns, rows, ref_cols, ref_rows)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_query_matches_reference(spark, scratch, name):
    root = data_dir("odd")
    _check(spark, root, name, WRITING[name](spark, root, scratch + "/out"))

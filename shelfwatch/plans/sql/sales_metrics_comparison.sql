-- sales_metrics_comparison: reference result in DuckDB SQL over the input tables (views named after them).
WITH lines AS (
    SELECT DISTINCT ON (line_id) * FROM revenue_lines
),
sales AS (
    SELECT date_trunc('month', order_date)::DATE AS period,
           count(DISTINCT order_no) FILTER (WHERE order_type = 'Sale') AS sales_orders,
           count(*) AS sales_lines,
           CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(28,2)) AS sales_gross,
           CAST(coalesce(sum(gross_revenue) FILTER (WHERE order_type = 'Return'), 0) AS DECIMAL(28,2)) AS return_gross,
           count(DISTINCT brand) AS brands_sold
    FROM lines GROUP BY 1
),
acts AS (
    SELECT DISTINCT ON (activity_id) * FROM agent_activity
),
cc AS (
    SELECT date_trunc('month', CAST(timezone('UTC', ts) AS DATE))::DATE AS period,
           CAST(coalesce(sum(orders), 0) AS BIGINT) AS cc_orders,
           CAST(coalesce(sum(interactions), 0) AS BIGINT) AS cc_interactions,
           CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(28,2)) AS cc_gross
    FROM acts GROUP BY 1
),
last_version AS (
    SELECT date_trunc('month', CAST(timezone('UTC', committed_at) AS DATE))::DATE AS period,
           arg_max(version, (committed_at, version)) AS month_end_version
    FROM table_commits WHERE table_name = 'product' GROUP BY 1
),
stock AS (
    SELECT version, CAST(coalesce(sum(total_quantity), 0) AS BIGINT) AS units_on_hand,
           count(*) FILTER (WHERE forsale IS NOT NULL AND forsale <> 'no') AS sellable_products
    FROM product_versions GROUP BY version
),
month_end AS (
    SELECT l.period, l.month_end_version, s.units_on_hand, s.sellable_products
    FROM last_version l LEFT JOIN stock s ON s.version = l.month_end_version
)
SELECT coalesce(s.period, c.period, m.period) AS period, s.sales_orders, s.sales_lines, s.sales_gross, s.return_gross,
       s.brands_sold, c.cc_orders, c.cc_interactions, c.cc_gross,
       CASE WHEN c.cc_orders IS NULL OR s.sales_orders IS NULL OR s.sales_orders = 0 THEN NULL
            ELSE (sign(c.cc_orders) * ((2 * abs(c.cc_orders * 10000) + s.sales_orders) // (2 * s.sales_orders)))::DOUBLE / 100
       END AS cc_order_share,
       m.month_end_version, m.units_on_hand, m.sellable_products
FROM sales s
FULL OUTER JOIN cc c ON c.period = s.period
FULL OUTER JOIN month_end m ON m.period = coalesce(s.period, c.period)
ORDER BY 1

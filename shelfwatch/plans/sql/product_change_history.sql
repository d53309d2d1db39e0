-- product_change_history: reference result in DuckDB SQL over the input tables (views named after them).
WITH present AS (
    SELECT version, row_number() OVER (ORDER BY version) AS step FROM (SELECT DISTINCT version FROM product_versions)
),
times AS (
    SELECT p.version, p.step, (SELECT max(committed_at) FROM table_commits c WHERE c.table_name = 'product' AND c.version = p.version) AS at
    FROM present p
),
states AS (
    SELECT DISTINCT p.step, v.id, v.today_vendor_id, v.total_quantity, v.today_cost, v.today_price, v.forsale
    FROM product_versions v JOIN present p ON p.version = v.version
),
numbered AS (
    SELECT *, step - row_number() OVER (PARTITION BY id, today_vendor_id, total_quantity, today_cost, today_price, forsale ORDER BY step) AS run
    FROM states
),
runs AS (
    SELECT id, today_vendor_id, total_quantity, today_cost, today_price, forsale, min(step) AS first_step, max(step) AS last_step
    FROM numbered GROUP BY id, today_vendor_id, total_quantity, today_cost, today_price, forsale, run
)
SELECT r.id, r.today_vendor_id, r.total_quantity, r.today_cost, r.today_price, r.forsale, f.version AS from_version, t.version AS to_version,
       timezone('UTC', f.at) AS valid_from, timezone('UTC', n.at) AS valid_to, t.step = (SELECT max(step) FROM present) AS is_current
FROM runs r JOIN times f ON f.step = r.first_step JOIN times t ON t.step = r.last_step LEFT JOIN times n ON n.step = r.last_step + 1

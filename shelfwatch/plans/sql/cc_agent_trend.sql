-- cc_agent_trend: reference result in DuckDB SQL over the input tables (views named after them).
WITH own AS (
    SELECT DISTINCT ON (activity_id) * FROM agent_activity
    WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-20 00:00:00+00'
),
sums AS (
    SELECT agent_no, agent_name, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(sum(orders) AS BIGINT) AS orders, CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(28,2)) AS gross_revenue, CAST(sum(interactions) AS BIGINT) AS interactions
    FROM own GROUP BY ALL
),
days AS (
    SELECT agent_no, agent_name, day,
           coalesce((sign((orders)*10000) * ((2 * abs((orders)*10000) + (interactions)) // (2 * nullif(interactions, 0))))::DOUBLE / 100, 0) AS conversion,
           orders, gross_revenue, interactions
    FROM sums
)
SELECT *, round(conversion - lag(conversion) OVER agent, 2) AS conversion_change,
       CAST(gross_revenue - lag(gross_revenue) OVER agent AS DECIMAL(28,2)) AS revenue_change
FROM days WINDOW agent AS (PARTITION BY agent_no, agent_name ORDER BY day)

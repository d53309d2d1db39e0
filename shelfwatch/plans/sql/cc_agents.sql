-- cc_agents: reference result in DuckDB SQL over the input tables (views named after them).
WITH win AS (
    SELECT DISTINCT ON (activity_id) activity_id, ts, agent_no, agent_name, team_no, team_name, supervisor_name,
           site_region, orders, gross_revenue, interactions
    FROM agent_activity
    WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-20 14:00:00+00'
),
slices AS (
    SELECT 'day' AS period, * FROM win WHERE ts >= TIMESTAMPTZ '2026-03-20 00:00:00+00'
    UNION ALL
    SELECT 'month' AS period, * FROM win WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-20 00:00:00+00'
    UNION ALL
    SELECT 'year' AS period, * FROM win WHERE ts < TIMESTAMPTZ '2026-03-20 00:00:00+00'
)
SELECT period, site_region, team_no, team_name, agent_no, agent_name,
       CASE WHEN (CAST(sum(orders) AS BIGINT)) IS NULL OR (CAST(sum(interactions) AS BIGINT)) IS NULL OR (CAST(sum(interactions) AS BIGINT)) = 0 THEN 0.0 ELSE (sign(((CAST(sum(orders) AS BIGINT)) * 10000)) * sign(CAST(sum(interactions) AS BIGINT)) * ((2 * abs(((CAST(sum(orders) AS BIGINT)) * 10000)) + abs(CAST(sum(interactions) AS BIGINT))) // (2 * abs(CAST(sum(interactions) AS BIGINT)))))::DOUBLE / 100 END AS conversion,
       CAST(sum(orders) AS BIGINT) AS orders,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(sum(interactions) AS BIGINT) AS interactions,
       CASE WHEN (CAST(sum(orders) AS BIGINT)) IS NULL OR (CAST(sum(orders) AS BIGINT)) = 0 OR (coalesce(sum(gross_revenue), 0)) IS NULL THEN 0.0 ELSE (sign(CAST((coalesce(sum(gross_revenue), 0)) * 100 AS BIGINT)) * sign(CAST(sum(orders) AS BIGINT)) * ((2 * abs(CAST((coalesce(sum(gross_revenue), 0)) * 100 AS BIGINT)) + abs(CAST(sum(orders) AS BIGINT))) // (2 * abs(CAST(sum(orders) AS BIGINT)))))::DOUBLE / 100 END AS aov
FROM slices GROUP BY period, site_region, team_no, team_name, agent_no, agent_name
ORDER BY period, team_name, gross_revenue DESC

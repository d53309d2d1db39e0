-- cc_period_slices: reference result in DuckDB SQL over the input tables (views named after them).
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
SELECT period, activity_id, timezone('UTC', ts) AS ts, agent_no, agent_name, team_no, team_name, supervisor_name,
       site_region, orders, gross_revenue, interactions
FROM slices

-- agent_activity_load: reference result in DuckDB SQL over the input tables (views named after them).
SELECT DISTINCT ON (activity_id) activity_id, timezone('UTC', ts) AS ts, agent_no, agent_name, team_no, team_name,
       supervisor_name, site_region, orders, gross_revenue, interactions, timezone('UTC', loaded_at) AS loaded_at
FROM agent_activity

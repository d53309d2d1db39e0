-- baseline_by_lookback: reference result in DuckDB SQL over the input tables (views named after them).
WITH recent AS (
    SELECT table_name, version, committed_at, operation,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, version DESC) - 1 AS INTEGER) AS rank
    FROM table_commits
    WHERE operation = 'MERGE'
    QUALIFY rank < 20
),
lb_cand AS (
    SELECT table_name, version, rank, CAST(floor(epoch(committed_at)) AS BIGINT) AS t,
           lag(version) OVER (PARTITION BY table_name ORDER BY rank) AS newer_version,
           lag(CAST(floor(epoch(committed_at)) AS BIGINT)) OVER (PARTITION BY table_name ORDER BY rank) AS newer_t
    FROM recent
),
lb_now AS (
    SELECT table_name, max(version) FILTER (WHERE rank = 0) AS current_version, max(t) FILTER (WHERE rank = 0) AS t0
    FROM lb_cand GROUP BY table_name
),
lb_pick AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.table_name ORDER BY abs(c.t - (z.t0 - 86400)), c.rank) AS rn
    FROM lb_cand c JOIN lb_now z USING (table_name)
    WHERE c.rank >= 1
),
baseline AS (
    SELECT z.table_name, z.current_version,
           CASE WHEN p.version IS NULL THEN NULL
                WHEN p.newer_t - p.t > 0 AND p.newer_t - p.t < 900 THEN p.newer_version
                ELSE p.version END AS previous_version
    FROM lb_now z LEFT JOIN (SELECT * FROM lb_pick WHERE rn = 1) p USING (table_name)
)
SELECT table_name, current_version, previous_version FROM baseline ORDER BY table_name

-- baseline_by_gap: reference result in DuckDB SQL over the input tables (views named after them).
WITH gap_ops(table_name, operation) AS (
    VALUES ('product', 'MERGE'), ('shipping', 'CREATE OR REPLACE TABLE AS SELECT')
),
gap_recent AS (
    SELECT c.table_name, c.version, c.committed_at, c.operation,
           row_number() OVER (PARTITION BY c.table_name ORDER BY c.committed_at DESC, c.version DESC) - 1 AS rank
    FROM table_commits c JOIN gap_ops g ON c.table_name = g.table_name AND c.operation = g.operation
),
gap_ranks AS (
    SELECT table_name, max(operation) AS operation,
           max(version) FILTER (WHERE rank = 0) AS v0, max(version) FILTER (WHERE rank = 1) AS v1,
           max(version) FILTER (WHERE rank = 2) AS v2,
           max(floor(epoch(committed_at))) FILTER (WHERE rank = 0) AS t0,
           max(floor(epoch(committed_at))) FILTER (WHERE rank = 1) AS t1
    FROM gap_recent WHERE rank < 10 GROUP BY table_name
),
gap_baseline AS (
    SELECT table_name, operation, v0 AS current_version,
           CASE WHEN v1 IS NULL THEN NULL WHEN t0 - t1 < 3600 THEN v2 ELSE v1 END AS previous_version
    FROM gap_ranks
)
SELECT table_name, operation, current_version, previous_version FROM gap_baseline ORDER BY table_name

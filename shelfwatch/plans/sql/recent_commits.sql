-- recent_commits: reference result in DuckDB SQL over the input tables (views named after them).
WITH recent AS (
    SELECT table_name, version, committed_at, operation,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, version DESC) - 1 AS INTEGER) AS rank
    FROM table_commits
    WHERE operation = 'MERGE'
    QUALIFY rank < 20
)
SELECT table_name, version, timezone('UTC', committed_at) AS committed_at, operation, rank
FROM recent ORDER BY table_name, rank

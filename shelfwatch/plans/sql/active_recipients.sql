-- active_recipients: reference result in DuckDB SQL over the input tables (views named after them).
SELECT team_no, email, type FROM cc_recipients WHERE activ = 'Y'

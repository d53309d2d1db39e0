-- recipient_lists: reference result in DuckDB SQL over the input tables (views named after them).
SELECT team_no,
       coalesce(list_sort(list(email) FILTER (WHERE lower(type) = 'to')), []::VARCHAR[]) AS to_list,
       coalesce(list_sort(list(email) FILTER (WHERE lower(type) = 'cc')), []::VARCHAR[]) AS cc_list
FROM cc_recipients WHERE activ = 'Y' GROUP BY team_no

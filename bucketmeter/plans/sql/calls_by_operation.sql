WITH made AS (SELECT workspace, coalesce(operation, '-') AS operation, httpstatus, errorcode FROM calls),
errors AS (
    SELECT workspace, operation, first(errorcode ORDER BY n DESC, errorcode) AS top_error
    FROM (SELECT workspace, operation, errorcode, count(*) AS n FROM made WHERE errorcode != '-' GROUP BY ALL)
    GROUP BY ALL
)
SELECT workspace, operation, count(*) AS calls, count(*) FILTER (httpstatus LIKE '2%') AS succeeded,
       count(*) FILTER (httpstatus LIKE '4%') AS client_errors, count(*) FILTER (httpstatus LIKE '5%') AS server_errors,
       count(*) FILTER (httpstatus IS NULL OR httpstatus[1] NOT IN ('2', '4', '5')) AS other_calls, top_error
FROM made LEFT JOIN errors USING (workspace, operation) GROUP BY ALL

WITH causes AS (
    SELECT workspace,
           CASE WHEN request_time = closes THEN 'boundary'
                WHEN match_kind = 'listing' AND starts_with(key, workspace || '/') THEN 'double'
                WHEN match_kind = 'listing' AND NOT list_bool_or(
                    [contains(request_uri, 'prefix=' || workspace || e) FOR e IN ['/', '%2F', '%2f', '&', ' ']])
                    THEN 'lookalike'
                ELSE 'sound' END AS cause
    FROM daily_calls
)
SELECT workspace, count(cause) AS billed_calls,
       count(*) FILTER (cause = 'boundary') AS boundary_calls, count(*) FILTER (cause = 'double') AS double_calls,
       count(*) FILTER (cause = 'lookalike') AS lookalike_calls, count(*) FILTER (cause = 'sound') AS sound_calls
FROM workspaces LEFT JOIN causes USING (workspace) GROUP BY ALL

SELECT workspace, opens AS interval_start, closes AS interval_end, count(match_kind) AS api_calls
FROM (FROM workspaces, logged_days) LEFT JOIN logged_calls USING (workspace, opens, closes) GROUP BY ALL

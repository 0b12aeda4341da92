SELECT grid.workspace, day::DATE AS usage_date, arg_max(rate, sampled_at) AS storage_gib, max(sampled_at) AS sampled_at,
       coalesce(max(sampled_at) < day + INTERVAL 1 DAY - INTERVAL 48 HOUR, true) AS is_stale
FROM (FROM workspaces, range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) AS dates(day)) AS grid
LEFT JOIN standing_samples AS s ON s.workspace = grid.workspace AND sampled_at < day + INTERVAL 1 DAY
GROUP BY grid.workspace, day

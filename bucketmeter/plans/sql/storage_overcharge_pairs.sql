SELECT workspace, top_name, top_name IN (FROM workspaces) AS top_is_workspace, n_objects, bytes
FROM (SELECT workspace, split_part(key, '/', 1) AS top_name, count(*) AS n_objects, sum(bytes)::BIGINT AS bytes
      FROM charged_objects WHERE NOT is_owner GROUP BY ALL)

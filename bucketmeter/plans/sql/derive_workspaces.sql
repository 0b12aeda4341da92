SELECT DISTINCT workspace, bucket AS bucket_name, name AS access_point_name, workspace IN (FROM workspaces) AS is_usable
FROM own_access_points

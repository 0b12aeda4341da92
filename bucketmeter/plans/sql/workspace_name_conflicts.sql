WITH named AS (
    SELECT access_point_name AS name, workspace,
           translate(workspace, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM targets
)
SELECT a.name AS name_a, b.name AS name_b, a.workspace AS workspace_a, b.workspace AS workspace_b,
       CASE WHEN a.workspace = b.workspace THEN 'same' WHEN a.folded = b.folded THEN 'case' ELSE 'prefix' END
           AS conflict
FROM named AS a JOIN named AS b
  ON a.folded = b.folded AND a.name < b.name OR a.workspace != b.workspace AND starts_with(b.workspace, a.workspace)

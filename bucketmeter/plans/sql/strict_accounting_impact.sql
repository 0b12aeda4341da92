WITH work_items(item, source, workspace, opens, closes, seen_until) AS (
    SELECT 'default', 'table', workspace, opens, closes, NULL::TIMESTAMP FROM workspaces, logged_days
    UNION ALL
    SELECT 'strict', 'strict', workspace, opens, closes, NULL FROM strict_workspaces, logged_days
),
-- include shared_billing
, stored AS (
    SELECT 'default' AS item, workspace, bytes FROM charged_objects
    UNION ALL
    SELECT 'strict', workspace, coalesce(size, 0)
    FROM objects JOIN strict_workspaces ON bucket = 'tenant-store' AND starts_with(key, workspace || '/')
),
bills AS (
    SELECT item, workspace, sku, quantity FROM billed_events
    UNION ALL
    SELECT item, workspace, 'AWS-S3-STORAGE', round_even(sum(bytes) / 2 ** 30, 6) FROM stored GROUP BY ALL
)
SELECT *, round(strict_quantity - default_quantity, 6) AS change
FROM (SELECT workspace, sku, round(sum(if(item = 'default', quantity, 0)), 6) AS default_quantity,
             round(sum(if(item = 'strict', quantity, 0)), 6) AS strict_quantity
      FROM bills GROUP BY ALL)
WHERE strict_quantity != default_quantity

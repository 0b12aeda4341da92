WITH work_items(item, source, workspace, opens, closes, seen_until) AS (
    SELECT 0, 'table', workspace, opens, closes, NULL::TIMESTAMP FROM workspaces, days
),
-- include shared_billing
SELECT uuid, event_start, event_end, sku, "user", workspace, quantity FROM billed_events

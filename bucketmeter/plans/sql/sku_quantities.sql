WITH work_items(item, source, workspace, opens, closes, seen_until) AS (
    SELECT 0, 'table', workspace, opens, closes, NULL::TIMESTAMP FROM workspaces, logged_days
),
-- include shared_billing
SELECT workspace, opens AS interval_start, closes AS interval_end, sku, amount AS quantity FROM billed_quantities

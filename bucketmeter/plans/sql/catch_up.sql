WITH work_items(item, source, workspace, opens, closes, seen_until) AS (
    SELECT 0, 'table', workspace, opens, closes, NULL::TIMESTAMP
    FROM (FROM workspaces, days)
    ANTI JOIN (FROM event_messages WHERE is_daily AND is_calls) USING (workspace, usage_date)
),
-- include shared_billing
SELECT uuid, event_start, event_end, sku, "user", workspace, quantity
FROM billed_events ANTI JOIN billing_ledger USING (uuid)

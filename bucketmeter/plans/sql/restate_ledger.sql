WITH work_items(item, source, workspace, opens, closes, seen_until) AS (
    SELECT 0, 'table', workspace, opens, closes, NULL::TIMESTAMP
    FROM workspaces, days WHERE usage_date <= DATE '2025-03-10'
),
-- include shared_billing
SELECT billed.uuid, billed.event_start, billed.event_end, billed.sku, billed."user", billed.workspace,
       billed.quantity,
       CASE WHEN held.uuid IS NULL THEN 'inserted'
            WHEN held.event_end != billed.event_end OR abs(held.quantity - billed.quantity) > 5e-7 THEN 'updated'
            ELSE 'confirmed' END AS outcome,
       held.quantity AS old_quantity
FROM billed_events AS billed LEFT JOIN standing_events AS held ON held.uuid = billed.uuid
UNION ALL
SELECT uuid, event_start, event_end, sku, "user", workspace, quantity, 'untouched', quantity
FROM standing_events ANTI JOIN billed_events USING (uuid)

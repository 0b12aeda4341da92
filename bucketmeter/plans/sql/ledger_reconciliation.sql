WITH published AS (
    SELECT * FROM standing_events WHERE is_daily AND usage_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-10'
),
work_items(item, source, workspace, opens, closes, seen_until) AS (
    SELECT 0, 'table', workspace, opens, closes, NULL::TIMESTAMP
    FROM workspaces, days WHERE usage_date <= DATE '2025-03-10'
),
-- include shared_billing
SELECT coalesce(p.workspace, m.workspace) AS workspace, coalesce(p.sku, m.sku) AS sku,
       count(*) FILTER (abs(p.quantity - m.quantity) < 5e-7) AS agreeing,
       count(*) FILTER (abs(p.quantity - m.quantity) >= 5e-7) AS differing,
       count(*) FILTER (m.uuid IS NULL) AS only_published, count(*) FILTER (p.uuid IS NULL) AS only_metered,
       round(coalesce(sum(p.quantity), 0), 6) AS published_quantity,
       round(coalesce(sum(m.quantity), 0), 6) AS metered_quantity
FROM published AS p FULL JOIN billed_events AS m ON p.uuid = m.uuid GROUP BY ALL

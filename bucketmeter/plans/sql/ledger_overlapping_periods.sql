WITH periods AS (SELECT DISTINCT workspace, sku, event_start, event_end, opens, closes FROM event_messages)
SELECT workspace, sku, a.event_start AS a_start, a.event_end AS a_end, b.event_start AS b_start, b.event_end AS b_end,
       (epoch_us(least(a.closes, b.closes)) - epoch_us(b.opens)) // 1000000 AS overlap_seconds,
       a.opens = b.opens AS same_uuid
FROM periods AS a JOIN periods AS b USING (workspace, sku)
WHERE (a.opens < b.opens OR a.opens = b.opens AND a.closes < b.closes) AND least(a.closes, b.closes) > b.opens

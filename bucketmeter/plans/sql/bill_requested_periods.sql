WITH work_items(item, source, workspace, opens, closes, seen_until) AS (
    SELECT request_id, 'requested', workspace, make_timestamp(epoch_us(interval_start)),
           make_timestamp(epoch_us(interval_end)), NULL::TIMESTAMP
    FROM billing_requests WHERE workspace != '' AND NOT contains(workspace, '/')
),
asked AS (SELECT DISTINCT workspace FROM work_items),
all_calls AS (
    SELECT * REPLACE ('requested' AS source), 'key' AS match_kind
    FROM requests JOIN asked ON starts_with(key, workspace || '/')
    UNION ALL
    SELECT * REPLACE ('requested' AS source), 'listing'
    FROM requests JOIN asked ON contains(request_uri, 'prefix=' || workspace)
                            AND contains(substr(request_uri, instr(request_uri, 'prefix=' || workspace)), '/')
),
-- include shared_billing
SELECT item AS request_id, uuid, event_start, event_end, sku, "user", workspace, quantity FROM billed_events

-- Turns a statement's work_items (item, source, workspace, opens, closes, seen_until) into billed_events.
billed_calls AS (
    SELECT item, work.workspace, opens, closes, match_kind, remoteip, bytes
    FROM work_items AS work
    LEFT JOIN all_calls AS call ON call.source = work.source AND call.workspace = work.workspace
        AND request_time BETWEEN date_trunc('second', opens) AND closes
        AND log_date BETWEEN opens::DATE AND closes::DATE
        AND NOT (work.source = 'strict' AND request_time = closes)
        AND delivered_at <= coalesce(seen_until, TIMESTAMP 'infinity')
),
billed_quantities AS (
    SELECT item, workspace, opens, closes, 'AWS-S3-API-CALLS' AS sku, count(match_kind)::DOUBLE AS amount
    FROM billed_calls GROUP BY ALL
    UNION ALL
    SELECT item, workspace, opens, closes, 'AWS-S3-DATA-TRANSFER-OUT-' || egress_class, sum(bytes) / 2 ** 30
    FROM billed_calls JOIN classes USING (remoteip) WHERE match_kind = 'key' GROUP BY ALL
),
billed_events AS (
    SELECT *, NULL::VARCHAR AS "user", round_even(amount, 6) AS quantity,
           [concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                      '89ab'[('0x' || h[17])::INT % 4 + 1] || h[18:20], h[21:32])
            FOR h IN [sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
                           || encode(workspace || '-' || sku || '-' || event_start))]][1] AS uuid
    FROM (SELECT *, replace(strftime(opens, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_start,
                 replace(strftime(closes, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_end
          FROM billed_quantities)
)

WITH items AS (
    SELECT *, 'AWS-S3-DATA-TRANSFER-OUT-' || egress_class AS sku,
           strftime(opens, '%Y-%m-%dT%H:%M:%S+00:00') AS event_start
    FROM owned_requests
    JOIN classes USING (remoteip)
    JOIN range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-01', INTERVAL 1 HOUR) AS hours(opens)
      ON request_time BETWEEN opens AND opens + INTERVAL 1 HOUR
     AND log_date BETWEEN opens::DATE AND (opens + INTERVAL 1 HOUR)::DATE
)
SELECT [concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                  '89ab'[('0x' || h[17])::INT % 4 + 1] || h[18:20], h[21:32])
        FOR h IN [sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
                       || encode(workspace || '-' || sku || '-' || event_start))]][1] AS event_uuid,
       workspace, sku, event_start, requestid, request_time, remoteip, bytes
FROM items

-- Turns a statement's sizes (workspace, snapshot_time, bytes) into rate_samples.
rate_samples AS (
    SELECT [concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                      '89ab'[('0x' || h[17])::INT % 4 + 1] || h[18:20], h[21:32])
            FOR h IN [sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
                           || encode(workspace || '-' || sku || '-' || sample_time))]][1] AS uuid,
           sample_time, sku, NULL::VARCHAR AS "user", workspace, round_even(coalesce(bytes, 0) / 2 ** 30, 6) AS rate
    FROM (SELECT *, 'AWS-S3-STORAGE' AS sku,
                 replace(strftime(snapshot_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS sample_time
          FROM sizes)
)

SELECT workspace, opens AS interval_start, closes AS interval_end, remoteip, sum(bytes)::BIGINT AS bytes,
       sum(bytes) / 2 ** 30 AS total_gb_transferred
FROM logged_calls WHERE match_kind = 'key' AND is_direct GROUP BY ALL

SELECT workspace, usage_date, remoteip, sum(bytes)::BIGINT AS bytes, sum(bytes) / 2 ** 30 AS total_gb_transferred,
       is_direct AS billable
FROM daily_calls WHERE match_kind = 'key' AND remoteip IS NOT NULL GROUP BY ALL

SELECT workspace, usage_date, count(*) AS calls, count(*) FILTER (is_late) AS late_calls,
       sum(sent)::BIGINT AS transfer_bytes, sum(if(is_late, sent, 0))::BIGINT AS late_bytes
FROM (SELECT *, delivered_at > closes + INTERVAL '3 hours 1 second' AS is_late,
             if(match_kind = 'key' AND is_direct, bytes, 0) AS sent
      FROM daily_calls)
GROUP BY ALL HAVING late_calls > 0

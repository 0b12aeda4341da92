SELECT *, transfer_bytes / nullif(sum(transfer_bytes) OVER (PARTITION BY workspace), 0) AS transfer_share
FROM (SELECT workspace, coalesce(requester, '-') AS requester, count(*) AS calls,
             sum(if(match_kind = 'key' AND is_direct, bytes, 0))::BIGINT AS transfer_bytes,
             sum(if(match_kind = 'key' AND egress_class = 'INTERNET', bytes, 0))::BIGINT AS internet_bytes
      FROM calls LEFT JOIN classes USING (remoteip) GROUP BY ALL)

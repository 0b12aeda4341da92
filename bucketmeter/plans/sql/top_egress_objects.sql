SELECT workspace, (row_number() OVER (PARTITION BY workspace ORDER BY bytes DESC, key))::INT AS place,
       key, bytes, requests, addresses
FROM (SELECT workspace, key, sum(bytes)::BIGINT AS bytes, count(*) AS requests, count(DISTINCT remoteip) AS addresses
      FROM owned_requests JOIN classes USING (remoteip) WHERE is_read AND egress_class = 'INTERNET' GROUP BY ALL)
WHERE bytes != 0 QUALIFY place <= 10

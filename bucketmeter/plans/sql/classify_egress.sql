SELECT remoteip, egress_class, count(*) AS requests, sum(bytes)::BIGINT AS bytes
FROM requests JOIN classes USING (remoteip) GROUP BY ALL

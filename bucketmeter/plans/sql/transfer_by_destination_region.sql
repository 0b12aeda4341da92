WITH narrowest AS (
    SELECT remoteip, first(region ORDER BY range_length DESC, region) AS region FROM holding_ranges GROUP BY remoteip
)
SELECT workspace, egress_class,
       CASE egress_class WHEN 'REGION' THEN 'north-1' WHEN 'INTERNET' THEN 'internet' ELSE region END AS destination,
       count(*) AS requests, sum(bytes)::BIGINT AS bytes, count(DISTINCT remoteip) AS addresses
FROM owned_requests JOIN classes USING (remoteip) LEFT JOIN narrowest USING (remoteip) GROUP BY ALL

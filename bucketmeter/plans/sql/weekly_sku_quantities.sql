WITH weeks AS (
    SELECT workspace, opens, opens + INTERVAL 7 DAY AS closes
    FROM workspaces, range(TIMESTAMP '2025-02-26', TIMESTAMP '2025-04-02', INTERVAL 7 DAY) AS grid(opens)
)
SELECT weeks.workspace, opens AS interval_start,
       count(*) FILTER (match_kind = 'key') AS key_calls,
       count(*) FILTER (match_kind = 'listing') AS listing_calls,
       count(match_kind) AS api_calls,
       sum(bytes) FILTER (match_kind = 'key' AND egress_class = 'REGION') / 2 ** 30 AS region_gib,
       sum(bytes) FILTER (match_kind = 'key' AND egress_class = 'INTERREGION') / 2 ** 30 AS interregion_gib,
       sum(bytes) FILTER (match_kind = 'key' AND egress_class = 'INTERNET') / 2 ** 30 AS internet_gib
FROM weeks
LEFT JOIN calls ON calls.workspace = weeks.workspace AND request_time BETWEEN opens AND closes
               AND log_date BETWEEN opens::DATE AND closes::DATE
LEFT JOIN classes USING (remoteip)
GROUP BY ALL

WITH earlier AS (FROM owned_inventory JOIN snapshots USING (snapshot_time) WHERE next_time IS NOT NULL),
later AS (FROM owned_inventory JOIN snapshots USING (snapshot_time) WHERE snapshot_number > 1)
SELECT coalesce(b.snapshot_time, a.next_time) AS snapshot_time, coalesce(a.workspace, b.workspace) AS workspace,
       count(*) FILTER (a.key IS NULL) AS added, count(*) FILTER (b.key IS NULL) AS removed,
       count(a.key || b.key) FILTER (a.size IS DISTINCT FROM b.size OR a.etag IS DISTINCT FROM b.etag) AS rewritten,
       count(a.key || b.key) FILTER (a.size IS NOT DISTINCT FROM b.size AND a.etag IS NOT DISTINCT FROM b.etag)
           AS unchanged,
       coalesce(sum(b.bytes) FILTER (a.key IS NULL), 0)::BIGINT AS added_bytes,
       coalesce(sum(a.bytes) FILTER (b.key IS NULL), 0)::BIGINT AS removed_bytes,
       sum(coalesce(b.bytes, 0) - coalesce(a.bytes, 0))::BIGINT AS net_bytes
FROM earlier AS a FULL JOIN later AS b ON a.key = b.key AND a.next_time = b.snapshot_time GROUP BY ALL

WITH holdings AS (
    SELECT workspace, etag, size, count(*) AS copies, count(*) OVER (PARTITION BY etag, size) AS holders
    FROM owned_inventory
    WHERE snapshot_time = (SELECT max(snapshot_time) FROM snapshots) AND etag IS NOT NULL AND size > 0
    GROUP BY workspace, etag, size
)
SELECT workspace, sum(size * copies)::BIGINT AS bytes, (sum(copies) - count(*))::BIGINT AS extra_copies,
       (sum(size * copies) - sum(size))::BIGINT AS extra_bytes, sum(if(holders > 1, size, 0))::BIGINT AS shared_bytes
FROM holdings GROUP BY ALL

WITH charged AS (
    SELECT workspace, requestid, sum(bytes) AS bytes
    FROM owned_requests WHERE is_direct AND requestid IS NOT NULL AND bytes > 0 GROUP BY ALL
),
running AS (
    SELECT *, sum(bytes) OVER (PARTITION BY workspace ORDER BY requestid) AS reached,
           sum(bytes) OVER (PARTITION BY workspace) AS whole
    FROM charged
)
SELECT workspace, requestid, bytes::BIGINT AS bytes, count(*)::INT AS marks, whole::BIGINT AS workspace_bytes
FROM (SELECT * FROM running JOIN range(1, 21) AS marks(i) ON 40 * reached >= (2 * i - 1) * whole
      QUALIFY row_number() OVER (PARTITION BY workspace, i ORDER BY requestid) = 1)
GROUP BY ALL

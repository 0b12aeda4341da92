WITH RECURSIVE halves AS (
    SELECT requestid, operation, min(key) AS key, min(request_time) AS copied_at
    FROM requests WHERE is_successful AND request_time IS NOT NULL AND key IS NOT NULL GROUP BY ALL
),
copies AS (
    SELECT requestid, t.copied_at, s.key AS source_key, t.key AS target_key
    FROM halves AS t JOIN halves AS s USING (requestid)
    WHERE t.operation = 'REST.COPY.OBJECT' AND s.operation = 'REST.COPY.OBJECT_GET'
),
linked AS (
    SELECT c.*, p.requestid AS parent
    FROM copies AS c LEFT JOIN copies AS p ON p.target_key = c.source_key AND p.copied_at < c.copied_at
    QUALIFY row_number() OVER (PARTITION BY c.requestid ORDER BY p.copied_at DESC, p.requestid) = 1
),
lineage AS (
    SELECT *, source_key AS origin_key, 1 AS generation FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT linked.*, origin_key, generation + 1 FROM linked JOIN lineage ON linked.parent = lineage.requestid
)
SELECT * EXCLUDE (parent) FROM lineage

SELECT bucket, key, min(snapshot_time) AS valid_from, arg_max_null(next_time, snapshot_time) AS valid_to,
       size, etag, storage_class
FROM (SELECT *, snapshot_number - row_number() OVER (
                 PARTITION BY bucket, key, size, etag, storage_class ORDER BY snapshot_time) AS run
      FROM inventory JOIN snapshots USING (snapshot_time))
GROUP BY bucket, key, size, etag, storage_class, run

SELECT snapshot_time, workspace, coalesce(storage_class, 'UNKNOWN') AS storage_class, count(*) AS n_objects,
       sum(bytes)::BIGINT AS bytes, round_even(sum(bytes) / 2 ** 30, 6) AS gib
FROM charged_inventory GROUP BY ALL

SELECT split_part(key, '/', 1) AS top_name, count(*) AS n_objects, coalesce(sum(size), 0)::BIGINT AS bytes,
       coalesce(sum(size) FILTER (key NOT IN (SELECT key FROM charged_objects)), 0)::BIGINT AS uncharged_bytes,
       make_timestamp(epoch_us(max(last_modified))) AS newest
FROM objects
WHERE bucket = 'tenant-store' AND key NOT IN (SELECT key FROM charged_objects WHERE is_owner)
GROUP BY top_name

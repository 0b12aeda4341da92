SELECT bucket, key[:cut] AS folder, (len(string_split(key[:cut], '/')) - 1)::INT AS depth, count(*) AS n_objects,
       coalesce(sum(size), 0)::BIGINT AS bytes,
       coalesce(sum(size) FILTER (NOT contains(key[cut + 1:], '/')), 0)::BIGINT AS own_bytes
FROM (SELECT bucket, key, size, unnest(generate_series(1, length(key))) AS cut FROM objects)
WHERE key[cut] = '/' GROUP BY ALL

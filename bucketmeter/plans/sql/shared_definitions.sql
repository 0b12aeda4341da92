-- The terms that the statements in this folder build on. All timestamps are UTC without a zone.
WITH
access_points AS (
    SELECT entry.bucket, entry.name
    FROM (SELECT unnest(access_point_list) AS entry FROM access_point_pages)
    WHERE entry.bucket IS NOT NULL AND entry.name IS NOT NULL
),
own_access_points AS (
    SELECT bucket, name, replace(name[13:], '-s3', '') AS workspace,
           regexp_replace(name[13:], '-s3$', '') AS strict_workspace
    FROM access_points
    WHERE bucket = 'tenant-store' AND lower(name[:12]) = 'lab-prod-k7-' AND strlen(name[:12]) = 12
),
targets AS (
    SELECT DISTINCT workspace, bucket AS bucket_name, name AS access_point_name
    FROM own_access_points WHERE workspace != '' AND NOT contains(workspace, '/')
),
workspaces AS (SELECT DISTINCT workspace FROM targets),
strict_workspaces AS (
    SELECT DISTINCT strict_workspace AS workspace
    FROM own_access_points WHERE strict_workspace != '' AND NOT contains(strict_workspace, '/')
),
days AS (
    SELECT opens, opens + INTERVAL 1 DAY AS closes, opens::DATE AS usage_date
    FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) AS march(opens)
),

line_tokens AS (
    SELECT *, regexp_extract(
        line,
        '^' || repeat('([^ ]*) ', 2) || '\[([^\]]*)\] ' || repeat('([^ ]*) ', 5) || '(-|"[^"]*") '
            || repeat('([^ ]*) ', 6) || repeat('(-|"[^"]*") ', 2) || repeat('([^ ]*) ', 6) || '([^ ]*)( [^ ]*)?',
        ['bucket_owner', 'bucket', 'requestdatetime', 'remoteip', 'requester', 'requestid', 'operation', 'key',
         'request_uri', 'httpstatus', 'errorcode', 'bytessent', 'objectsize', 'totaltime', 'turnaroundtime',
         'referrer', 'useragent', 'versionid', 'hostid', 'sigv', 'ciphersuite', 'authtype', 'endpoint',
         'tlsversion', 'accesspointarn']) AS token
    FROM raw_logs
),
parsed_lines AS (
    SELECT * REPLACE (
               try_cast(regexp_extract(bytessent, '^[+-]?[0-9]+$') AS BIGINT) AS bytessent,
               try_cast(regexp_extract(objectsize, '^[+-]?[0-9]+$') AS BIGINT) AS objectsize,
               substr(nullif(accesspointarn, ''), 2) AS accesspointarn),
           bytessent AS bytes_token, request_uri IS NOT NULL AS is_valid
    FROM (SELECT * EXCLUDE (token), unnest(if(token.request_uri != '', token, NULL)) FROM line_tokens)
),
log_rows AS NOT MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at),
           CASE WHEN regexp_full_match(requestdatetime, '\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d\d[0-5]\d')
                THEN make_timestamp(epoch_us(try_strptime(requestdatetime, '%d/%b/%Y:%H:%M:%S %z')))
           END AS request_time,
           coalesce(bytessent, 0) AS bytes,
           coalesce(remoteip != '-', false) AS is_direct,
           httpstatus LIKE '2%' AS is_successful,
           httpstatus LIKE '2%' AND operation = 'REST.GET.OBJECT' AS is_read
    FROM (SELECT 'table' AS source, * FROM access_logs
          UNION ALL BY NAME SELECT 'files' AS source, * FROM parsed_lines)
),
requests AS (SELECT * FROM log_rows WHERE source = 'table'),
file_requests AS (SELECT * FROM log_rows WHERE source = 'files'),
owned_requests AS (SELECT * FROM requests JOIN workspaces ON starts_with(key, workspace || '/')),
decoded AS (
    SELECT text, CASE WHEN regexp_full_match(text, '([^%]|%[0-9a-fA-F]{2})+') THEN decode(unhex(array_to_string(
               [if(piece[1] = '%', piece[2:], hex(piece)) FOR piece IN regexp_extract_all(text, '%..|[^%]+')], '')),
               'replace') ELSE text END AS plain
    FROM (SELECT key AS text FROM access_logs
          UNION SELECT regexp_extract(request_uri, '[?&]prefix=([^& "]*)', 1) FROM access_logs)
),

address_parts AS (
    SELECT text, string_split(regexp_extract(text, '[^:]*$'), '.') AS octets,
           len(octets) = 4 AND list_bool_and([coalesce(try_cast(o AS UTINYINT)::VARCHAR = o, false) FOR o IN octets])
               AS ends_dotted,
           if(ends_dotted, array_to_string([lpad(bin(try_cast(o AS INT)), 8, '0') FOR o IN octets], ''), '')
               AS dotted_bits,
           [if(side = '', [], string_split(side, ':'))
            FOR side IN string_split(if(ends_dotted, regexp_replace(text, '[^:]*$', '0:0'), text), '::')] AS sides,
           flatten(sides) AS hextets
    FROM (SELECT remoteip AS text FROM log_rows UNION SELECT split_part(cidr, '/', 1) FROM ip_ranges)
),
addresses AS (
    SELECT text, dotted_bits AS bits FROM address_parts WHERE ends_dotted AND NOT contains(text, ':')
    UNION ALL
    SELECT text, left(array_to_string(
               [lpad(bin(try_cast('0x' || g AS INT)), 16, '0')
                FOR g IN sides[1] || ['0' FOR n IN range(8 - len(hextets))] || coalesce(sides[2], [])], ''),
               128 - length(dotted_bits)) || dotted_bits
    FROM address_parts
    WHERE (len(sides) = 1 AND len(hextets) = 8 OR len(sides) = 2 AND len(hextets) < 8)
      AND len([g FOR g IN hextets IF NOT regexp_full_match(g, '[0-9a-fA-F]{1,4}')]) = 0
),
holding_ranges AS (
    SELECT client.text AS remoteip, region, range_length
    FROM (SELECT *, try_cast(regexp_extract(cidr, '^[^/]*/([0-9]+)$', 1) AS INT) AS range_length FROM ip_ranges)
    JOIN addresses AS network ON network.text = split_part(cidr, '/', 1) AND range_length <= length(network.bits)
    JOIN addresses AS client ON length(client.bits) = length(network.bits)
                            AND starts_with(client.bits, left(network.bits, range_length))
),
classes AS (
    SELECT remoteip,
           CASE bool_or(region = 'north-1') WHEN true THEN 'REGION' WHEN false THEN 'INTERREGION' ELSE 'INTERNET' END
               AS egress_class
    FROM (SELECT text AS remoteip FROM address_parts WHERE text != '-') LEFT JOIN holding_ranges USING (remoteip)
    GROUP BY remoteip
),

all_calls AS NOT MATERIALIZED (
    SELECT *, 'key' AS match_kind FROM log_rows JOIN workspaces ON starts_with(key, workspace || '/')
    UNION ALL
    SELECT *, 'listing' FROM (FROM log_rows WHERE contains(request_uri, 'prefix='))
    JOIN workspaces ON contains(request_uri, 'prefix=' || workspace)
                   AND contains(substr(request_uri, instr(request_uri, 'prefix=' || workspace)), '/')
    UNION ALL
    SELECT listed.* EXCLUDE (folder) REPLACE ('strict' AS source), workspace,
           if(starts_with(key, workspace || '/'), 'key', 'listing')
    FROM (SELECT requests.*, split_part(plain, '/', 1) AS folder
          FROM requests LEFT JOIN decoded ON text = regexp_extract(request_uri, '[?&]prefix=([^& "]*)', 1)) AS listed
    JOIN strict_workspaces ON starts_with(key, workspace || '/') OR folder = workspace
),
calls AS (SELECT * FROM all_calls WHERE source = 'table'),
logged_days AS (
    SELECT opens, opens + INTERVAL 1 DAY AS closes
    FROM (SELECT unnest(generate_series(min(log_date) - INTERVAL 1 DAY, max(log_date)::TIMESTAMP, INTERVAL 1 DAY)) AS opens
          FROM access_logs)
),
logged_calls AS (
    SELECT * FROM calls JOIN logged_days ON request_time BETWEEN opens AND closes
                                        AND log_date BETWEEN opens::DATE AND closes::DATE
),
daily_calls AS (
    SELECT * FROM calls JOIN days ON request_time BETWEEN opens AND closes
                                 AND log_date BETWEEN opens::DATE AND closes::DATE
),

objects AS (
    SELECT bucket, unnest(entry)
    FROM (SELECT bucket, unnest(contents) AS entry FROM listing_pages) WHERE entry.key IS NOT NULL
),
charged_objects AS (
    SELECT *, coalesce(size, 0) AS bytes, starts_with(key, workspace || '/') AS is_owner
    FROM objects JOIN workspaces ON bucket = 'tenant-store' AND starts_with(key, workspace)
),
inventory AS (
    SELECT * REPLACE (make_timestamp(epoch_us(snapshot_time)) AS snapshot_time,
                      make_timestamp(epoch_us(last_modified)) AS last_modified),
           coalesce(size, 0) AS bytes
    FROM object_inventory
),
snapshots AS (
    SELECT snapshot_time, lead(snapshot_time) OVER (ORDER BY snapshot_time) AS next_time,
           row_number() OVER (ORDER BY snapshot_time) AS snapshot_number
    FROM (SELECT DISTINCT snapshot_time FROM inventory)
),
charged_inventory AS (
    SELECT * FROM inventory JOIN workspaces ON bucket = 'tenant-store' AND starts_with(key, workspace)
),
owned_inventory AS (SELECT * FROM charged_inventory WHERE starts_with(key, workspace || '/')),

event_messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at),
           event_start::TIMESTAMP AS opens, event_end::TIMESTAMP AS closes, opens::DATE AS usage_date,
           opens = usage_date AND closes = opens + INTERVAL 1 DAY AS is_daily,
           sku = 'AWS-S3-API-CALLS' AS is_calls
    FROM billing_ledger
),
standing_events AS (
    SELECT * FROM event_messages QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY published_at, message_id) = 1
),
sample_messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at), sample_time::TIMESTAMP AS sampled_at
    FROM sample_ledger
),
standing_samples AS (
    SELECT * FROM sample_messages QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY published_at, message_id) = 1
)

SELECT *, (SELECT max(closes) FROM event_messages WHERE workspace = folder) AS billed_until
FROM (SELECT split_part(key, '/', 1) AS folder, count(*) AS requests,
             sum(if(is_direct, bytes, 0))::BIGINT AS transfer_bytes, max(request_time) AS last_request
      FROM requests ANTI JOIN workspaces ON starts_with(key, workspace || '/')
      WHERE bucket = 'tenant-store' AND contains(key, '/')
      GROUP BY ALL HAVING bool_or(is_successful))

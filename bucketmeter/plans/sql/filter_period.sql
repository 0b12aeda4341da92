SELECT requestid, operation, key, request_time, log_date FROM requests
WHERE request_time BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-04-01'
  AND log_date BETWEEN DATE '2025-03-01' AND DATE '2025-04-01'

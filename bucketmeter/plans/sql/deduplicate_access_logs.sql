WITH records AS (
    SELECT *, to_json(row(*COLUMNS(* EXCLUDE (log_date, delivered_at))))::VARCHAR AS fields,
           coalesce(UNPACK(COLUMNS(* EXCLUDE (log_date, delivered_at))::VARCHAR)) AS any_field
    FROM access_logs
)
SELECT requestid, operation, key, requestdatetime, bytessent, log_date,
       make_timestamp(epoch_us(delivered_at)) AS delivered_at, count(*) OVER (PARTITION BY fields) AS copies
FROM records WHERE any_field IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fields ORDER BY delivered_at, log_date) = 1

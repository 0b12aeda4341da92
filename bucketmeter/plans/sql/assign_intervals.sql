SELECT requestid, request_time, log_date, opens AS interval_start, closes AS interval_end
FROM requests
JOIN logged_days ON request_time BETWEEN opens AND closes AND log_date BETWEEN opens::DATE AND closes::DATE

SELECT bucket_owner, bucket, requestdatetime, remoteip, requester, requestid, operation, key,
       request_uri, httpstatus, errorcode, bytessent, objectsize, totaltime, turnaroundtime, referrer,
       useragent, versionid, hostid, sigv, ciphersuite, authtype, endpoint, tlsversion, accesspointarn,
       request_time, log_date, is_valid
FROM file_requests

SELECT workspace, requestid, key FROM owned_requests

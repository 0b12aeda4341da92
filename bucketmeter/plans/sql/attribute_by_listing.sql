SELECT workspace, requestid, request_uri FROM calls WHERE match_kind = 'listing'

SELECT workspace, match_kind, requestid, operation, bytessent FROM calls

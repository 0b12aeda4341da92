SELECT workspace, key, bytes, is_owner FROM charged_objects

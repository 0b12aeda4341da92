SELECT uuid, event_start, event_end, sku, "user", workspace, quantity FROM standing_events

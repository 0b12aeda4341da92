SELECT uuid, event_start, event_end, sku, "user", workspace, quantity, message_id, published_at FROM standing_events

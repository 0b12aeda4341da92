SELECT uuid, event_start, event_end, sku, "user", workspace, quantity, message_id, published_at FROM event_messages
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY published_at DESC, message_id DESC) = 1

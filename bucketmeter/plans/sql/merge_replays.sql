SELECT uuid, sample_time, sku, "user", workspace, rate, message_id, published_at FROM standing_samples

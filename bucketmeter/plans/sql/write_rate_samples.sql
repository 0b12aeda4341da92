SELECT uuid, sample_time, sku, "user", workspace, rate FROM standing_samples

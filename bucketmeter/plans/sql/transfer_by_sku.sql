SELECT workspace, opens AS interval_start, closes AS interval_end, 'AWS-S3-DATA-TRANSFER-OUT-' || egress_class AS sku,
       sum(bytes)::BIGINT AS bytes, sum(bytes) / 2 ** 30 AS quantity
FROM logged_calls JOIN classes USING (remoteip) WHERE match_kind = 'key' GROUP BY ALL

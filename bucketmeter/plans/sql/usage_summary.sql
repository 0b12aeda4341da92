SELECT workspace, 'tenant-store' AS bucket_name, coalesce(latest, 0) AS storage_gb, data_transfer_gb, api_calls_count
FROM workspaces
LEFT JOIN (SELECT workspace, arg_max(rate, sampled_at) AS latest FROM standing_samples GROUP BY ALL) USING (workspace)
LEFT JOIN (SELECT workspace, round(sum(quantity) FILTER (sku LIKE '%-TRANSFER-OUT-%'), 6) AS data_transfer_gb,
                  (sum(quantity) FILTER (is_calls))::BIGINT AS api_calls_count
           FROM standing_events GROUP BY ALL) USING (workspace)

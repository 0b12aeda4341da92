WITH daily AS (SELECT * FROM standing_events WHERE is_daily)
SELECT *, quantity / baseline AS ratio
FROM (SELECT e.workspace, e.sku, e.usage_date, e.quantity,
             list_sort(list(h.quantity))[(count(*) + 1) // 2] AS baseline, count(*) AS history_days
      FROM daily AS e JOIN daily AS h ON e.workspace = h.workspace AND e.sku = h.sku
                                     AND e.usage_date - h.usage_date BETWEEN 1 AND 14
      GROUP BY ALL)
WHERE history_days >= 7 AND baseline > 0 AND quantity > 4 * baseline

WITH daily AS (SELECT workspace, sku, usage_date, round(sum(quantity), 6) AS quantity FROM standing_events GROUP BY ALL)
SELECT d.workspace, d.sku, d.usage_date, d.quantity,
       round(sum(e.quantity) FILTER (e.usage_date >= date_trunc('month', d.usage_date)), 6) AS month_to_date,
       round(sum(e.quantity) FILTER (e.usage_date > d.usage_date - 7), 6) AS trailing_week,
       sum(e.quantity) FILTER (e.usage_date = d.usage_date - 7) AS week_before
FROM daily AS d JOIN daily AS e ON d.workspace = e.workspace AND d.sku = e.sku AND e.usage_date <= d.usage_date
GROUP BY ALL

SELECT CASE WHEN month IS NULL THEN 'total' WHEN tenant IS NULL THEN 'month' ELSE 'workspace' END AS grain,
       coalesce(month, '*') AS billing_month, sku, coalesce(tenant, '*') AS workspace,
       round(sum(amount), 6) AS quantity, count(*) AS n_events,
       count(DISTINCT tenant) FILTER (amount > 0) AS active_workspaces
FROM (SELECT strftime(opens, '%Y-%m') AS month, sku, workspace AS tenant, quantity AS amount FROM standing_events)
GROUP BY sku, ROLLUP (month, tenant)

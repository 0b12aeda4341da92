WITH spans AS (
    SELECT workspace, rate, sampled_at, lead(sampled_at) OVER (PARTITION BY workspace ORDER BY sampled_at) AS held_until
    FROM standing_samples
),
pieces AS (
    SELECT *, (epoch_us(least(held_until, month + INTERVAL 1 MONTH)) - epoch_us(greatest(sampled_at, month))) / 3.6e9
               AS hours
    FROM (SELECT *, unnest(range(date_trunc('month', sampled_at), held_until, INTERVAL 1 MONTH)) AS month FROM spans)
)
SELECT workspace, strftime(month, '%Y-%m') AS billing_month, sum(hours) AS covered_hours,
       sum(rate * hours) AS gib_hours, sum(rate * hours) / sum(hours) AS mean_gib
FROM pieces GROUP BY ALL HAVING sum(hours) > 0

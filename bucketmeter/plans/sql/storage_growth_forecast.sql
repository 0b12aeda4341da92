WITH points AS (SELECT workspace, rate, epoch(sampled_at - TIMESTAMP '2025-01-01') / 86400 AS x FROM standing_samples)
SELECT workspace, n_samples, if(abs(slope) < 1e-9, 0, slope) AS gib_per_day,
       greatest(mean_rate + slope * (DATE '2025-05-01' - DATE '2025-01-01' - mean_x), 0) AS forecast_gib
FROM (SELECT workspace, count(*) AS n_samples, covar_pop(x, rate) / var_pop(x) AS slope,
             avg(rate) AS mean_rate, avg(x) AS mean_x
      FROM points GROUP BY ALL)
WHERE n_samples >= 3

WITH billed AS (SELECT DISTINCT workspace, usage_date FROM event_messages WHERE is_daily AND is_calls)
SELECT a.workspace, a.usage_date + 1 AS first_day, min(b.usage_date) - 1 AS last_day,
       (min(b.usage_date) - a.usage_date - 1)::BIGINT AS missing_days
FROM billed AS a JOIN billed AS b ON a.workspace = b.workspace AND a.usage_date < b.usage_date
GROUP BY a.workspace, a.usage_date HAVING missing_days > 0

-- include: current_ledger
, pairs AS (
  SELECT firm_id, revenue AS actual, lag(revenue) OVER (PARTITION BY firm_id ORDER BY month) AS predicted FROM kept
),
p AS (SELECT * FROM pairs WHERE predicted IS NOT NULL)
SELECT firm_id, count(*) AS pairs, avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
  avg(100 * abs(actual - predicted) / nullif(abs(actual), 0)) AS mape,
  CASE WHEN var_pop(actual) * count(*) <> 0
    THEN 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END AS r2
FROM p GROUP BY firm_id

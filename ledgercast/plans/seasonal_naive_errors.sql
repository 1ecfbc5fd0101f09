-- include: current_ledger
, rows_p AS (SELECT * FROM current_ledger WHERE NOT is_placeholder AND profit IS NOT NULL),
pairs AS (
  SELECT firm_id, profit AS earlier, lead(profit, 12) OVER (PARTITION BY firm_id ORDER BY month) AS later FROM rows_p
),
p AS (SELECT * FROM pairs WHERE later IS NOT NULL)
SELECT firm_id, count(*) AS pairs, avg(abs(later - earlier)) AS mae,
  sqrt(avg((later - earlier) * (later - earlier))) AS rmse,
  avg(100 * abs(later - earlier) / nullif(abs(earlier), 0)) AS mape
FROM p GROUP BY firm_id

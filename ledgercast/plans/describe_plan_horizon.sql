-- include: plan_history
, firsts AS (SELECT firm_id, plan[1] AS p1 FROM history WHERE kind = 'profit' AND plan[1] IS NOT NULL)
SELECT firm_id, count(*) AS n, avg(p1) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(p1) END AS std,
  min(p1) AS min, quantile_cont(p1, 0.25) AS p25, quantile_cont(p1, 0.5) AS p50, quantile_cont(p1, 0.75) AS p75,
  max(p1) AS max
FROM firsts GROUP BY firm_id

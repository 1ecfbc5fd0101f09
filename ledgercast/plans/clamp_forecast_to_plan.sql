-- include: current_ledger plan_history
, rows_p AS (SELECT * FROM current_ledger WHERE NOT is_placeholder AND profit IS NOT NULL),
hist AS (
  SELECT firm_id, month, profit,
    profit / nullif(lag(profit) OVER (PARTITION BY firm_id, month(month) ORDER BY month), 0) - 1 AS growth
  FROM rows_p
),
by_moy AS (
  SELECT firm_id, month(month) AS moy, arg_max(profit, month) AS base, avg(growth) AS mean_growth
  FROM hist GROUP BY firm_id, month(month)
),
last_m AS (SELECT firm_id, max(month) AS last_month FROM hist GROUP BY firm_id),
fut AS (
  SELECT l.firm_id, CAST(l.last_month + to_months(s.step) AS DATE) AS month, b.base * (1 + b.mean_growth) AS forecast
  FROM last_m l CROSS JOIN range(1, 13) AS s(step)
  LEFT JOIN by_moy b ON b.firm_id = l.firm_id AND b.moy = month(l.last_month + to_months(s.step))
),
newest AS (
  SELECT firm_id, arg_max(plan, closing_month) AS plan, max(closing_month) AS closing_month
  FROM history WHERE kind = 'profit' GROUP BY firm_id
),
j AS (
  SELECT f.firm_id, f.month, f.forecast,
    CASE WHEN date_diff('month', n.closing_month, f.month) BETWEEN 1 AND 15
      THEN n.plan[date_diff('month', n.closing_month, f.month)] END AS plan
  FROM fut f LEFT JOIN newest n ON n.firm_id = f.firm_id
),
c AS (
  SELECT *, CASE WHEN plan IS NULL OR forecast IS NULL THEN forecast
    ELSE least(greatest(forecast, least(0.5 * plan, 1.5 * plan)), greatest(0.5 * plan, 1.5 * plan)) END AS clamped
  FROM j
)
SELECT firm_id, month, forecast, plan, clamped, clamped IS DISTINCT FROM forecast AS clamped_flag FROM c

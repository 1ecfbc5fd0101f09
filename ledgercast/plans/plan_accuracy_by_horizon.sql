-- include: current_ledger plan_history
, actuals AS (
  SELECT firm_id, month AS target_month, 'profit' AS kind, profit AS actual FROM current_ledger WHERE NOT is_placeholder
  UNION ALL
  SELECT firm_id, month, 'revenue', revenue FROM current_ledger WHERE NOT is_placeholder
),
pairs AS (
  SELECT p.firm_id, p.kind, p.horizon, p.planned, a.actual
  FROM plan_long p JOIN actuals a ON a.firm_id = p.firm_id AND a.kind = p.kind AND a.target_month = p.target_month
  WHERE p.planned IS NOT NULL AND a.actual IS NOT NULL
)
SELECT firm_id, kind, horizon, count(*) AS pairs, avg(abs(actual - planned)) AS mae,
  sqrt(avg((actual - planned) * (actual - planned))) AS rmse,
  avg(100 * abs(actual - planned) / nullif(abs(actual), 0)) AS mape,
  avg(planned - actual) AS bias
FROM pairs GROUP BY firm_id, kind, horizon

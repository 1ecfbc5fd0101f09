-- include: current_ledger plan_history
, pairs AS (
  SELECT p.firm_id, p.planned, c.profit AS actual
  FROM plan_long p JOIN current_ledger c ON c.firm_id = p.firm_id AND c.month = p.target_month
  WHERE p.kind = 'profit' AND p.horizon = 1 AND NOT c.is_placeholder
    AND p.planned IS NOT NULL AND c.profit IS NOT NULL
)
SELECT firm_id, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_pop(planned) > 0 AND stddev_pop(actual) > 0
    THEN covar_pop(planned, actual) / (stddev_pop(planned) * stddev_pop(actual)) END AS correlation
FROM pairs GROUP BY firm_id

-- include: current_ledger plan_history complete_history
, planned AS (
  SELECT firm_id, kind, closing_month, CAST(closing_month + to_months(h) AS DATE) AS month, plan[h] AS value
  FROM complete_history CROSS JOIN range(1, 16) AS r(h) WHERE plan[h] IS NOT NULL
),
falls AS (
  SELECT *, lag(value) OVER (PARTITION BY firm_id, kind, month ORDER BY closing_month) - value AS fall FROM planned
),
cuts AS (
  SELECT firm_id, kind, month, fall, closing_month FROM falls WHERE fall > 0
  QUALIFY row_number() OVER (PARTITION BY firm_id, kind, month ORDER BY fall DESC, closing_month) = 1
)
SELECT p.firm_id, p.kind, p.month, count(*) AS plans, arg_min(p.value, p.closing_month) AS first_plan,
  arg_max(p.value, p.closing_month) AS last_plan,
  arg_min(p.value, p.closing_month) - arg_max(p.value, p.closing_month) AS fade,
  coalesce(any_value(c.fall), 0) AS largest_cut, any_value(c.closing_month) AS cut_at,
  any_value(CASE p.kind WHEN 'revenue' THEN l.revenue WHEN 'profit' THEN l.profit END) AS actual,
  arg_max(p.value, p.closing_month) - any_value(CASE p.kind WHEN 'revenue' THEN l.revenue WHEN 'profit' THEN l.profit END) AS miss
FROM planned p LEFT JOIN cuts c ON c.firm_id = p.firm_id AND c.kind = p.kind AND c.month = p.month
LEFT JOIN current_ledger l ON l.firm_id = p.firm_id AND l.month = p.month AND NOT l.is_placeholder
GROUP BY p.firm_id, p.kind, p.month

-- include: current_ledger
, books AS (
  SELECT firm_id, month_start AS month, revenue, profit, revenue_budget, profit_budget FROM ledger_ranked
  WHERE loaded_at = newest AND same_time = 1 AND coalesce(revenue NOT IN (0, 1), true)
),
long AS (
  SELECT firm_id, month, 'revenue' AS measure, revenue AS value, revenue_budget AS budget FROM books
  UNION ALL SELECT firm_id, month, 'profit', profit, profit_budget FROM books
),
anchor AS (SELECT firm_id, max(month) AS anchor_month FROM kept GROUP BY firm_id),
periods AS (
  SELECT firm_id, anchor_month, 'month' AS period, anchor_month AS since FROM anchor
  UNION ALL SELECT firm_id, anchor_month, 'year', date_trunc('year', anchor_month) FROM anchor
  UNION ALL SELECT firm_id, anchor_month, 'last12', anchor_month - to_months(11) FROM anchor
)
SELECT p.firm_id, l.measure, p.period, p.anchor_month, sum(l.value) AS actual,
  sum(l.value - l.budget) AS against_budget, count(l.value - l.budget) AS budget_months,
  sum(l.value - y.value) AS against_last_year, count(l.value - y.value) AS last_year_months
FROM periods p JOIN long l ON l.firm_id = p.firm_id AND l.month BETWEEN p.since AND p.anchor_month
LEFT JOIN long y ON y.firm_id = l.firm_id AND y.measure = l.measure AND y.month = l.month - to_months(12)
GROUP BY ALL

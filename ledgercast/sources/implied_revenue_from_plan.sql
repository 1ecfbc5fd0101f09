-- include: current_ledger workbook_lines
, margins AS (
  SELECT firm_id, arg_max(backlog_margin, month) AS margin FROM current_ledger
  WHERE backlog_margin IS NOT NULL AND backlog_margin <> 0 GROUP BY firm_id
),
t AS (
  SELECT l.*, mg.margin,
    CASE WHEN l.section = 'other' THEN mg.margin ELSE l.fee END AS divisor
  FROM lines l LEFT JOIN margins mg USING (firm_id)
)
SELECT firm_id, sheet, horizon, any_value(month_end) AS month_end,
  coalesce(sum(gp) FILTER (WHERE section = 'active'), 0) AS active_gp,
  coalesce(sum(gp) FILTER (WHERE section = 'other'), 0) AS other_gp,
  coalesce(sum(gp) FILTER (WHERE section = 'marketing'), 0) AS marketing_gp,
  any_value(margin) AS margin,
  coalesce(sum(gp / divisor) FILTER (WHERE gp IS NOT NULL AND divisor IS NOT NULL AND divisor <> 0), 0) AS implied_revenue
FROM t GROUP BY firm_id, sheet, horizon

-- Seasonal revenue forecast for the 12 months after each firm's anchor.
kept_growth AS (
  SELECT firm_id, month, revenue, month(month) AS moy,
    revenue / nullif(lag(revenue) OVER (PARTITION BY firm_id, month(month) ORDER BY month), 0) - 1 AS growth
  FROM kept
),
moy_stats AS (
  SELECT firm_id, moy, arg_max(revenue, month) AS base, avg(growth) AS mean_growth
  FROM kept_growth GROUP BY firm_id, moy
),
anchors AS (SELECT firm_id, max(month) AS anchor FROM kept GROUP BY firm_id),
forecast AS (
  SELECT a.firm_id, CAST(a.anchor + to_months(s.step) AS DATE) AS month, CAST(s.step AS INT) AS step,
    m.base, m.mean_growth, m.base * (1 + m.mean_growth) AS forecast
  FROM anchors a CROSS JOIN range(1, 13) AS s(step)
  LEFT JOIN moy_stats m ON m.firm_id = a.firm_id AND m.moy = month(a.anchor + to_months(s.step))
),
recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY firm_id ORDER BY month DESC) AS rn FROM kept
  ) WHERE rn <= 6
),
patched AS (
  SELECT a.firm_id, a.anchor AS anchor_month, k.backlog AS ledger_backlog, l.live_backlog,
    coalesce(l.live_backlog, k.backlog) AS backlog, coalesce(l.lines, 0) AS lines
  FROM anchors a
  JOIN kept k ON k.firm_id = a.firm_id AND k.month = a.anchor
  LEFT JOIN (
    SELECT firm_id, sum(backlog) AS live_backlog, count(*) AS lines
    FROM live_backlog WHERE sort <> 2 GROUP BY firm_id
  ) l ON l.firm_id = a.firm_id
),
actual_backlog AS (
  SELECT r.firm_id, r.month, CASE WHEN r.month = p.anchor_month THEN p.backlog ELSE r.backlog END AS backlog,
    p.anchor_month
  FROM recent r JOIN patched p ON p.firm_id = r.firm_id
)

-- include: current_ledger seasonal_forecast plan_history
, months AS (SELECT DISTINCT firm_id, month_start FROM ledger_distinct),
gaps AS (
  SELECT a.firm_id, datediff('month', min(c.month), any_value(a.anchor)) + 1 > count(*) AS failed
  FROM anchors a JOIN current_ledger c ON c.firm_id = a.firm_id AND c.month <= a.anchor GROUP BY a.firm_id
),
sheets AS (
  SELECT firm_id, sheet, count(*) FILTER (WHERE col_no = 1 AND upper(trim(text)) = 'ACTIVE PROJECTS G.P.') = 0
    OR count(*) FILTER (WHERE col_no = 1 AND upper(trim(text)) = 'MARKETING PROJECTS G.P.') = 0 AS failed
  FROM workbook_cells GROUP BY firm_id, sheet
),
indicators AS (
  SELECT coalesce(TRY_STRPTIME(trim(observed), ['%Y-%m-%d', '%m/%d/%Y', '%B %d, %Y', '%b %d, %Y', '%b %Y', '%B %Y']) IS NULL
    OR TRY_CAST(regexp_replace(regexp_replace(regexp_replace(value, '\s', '', 'g'), 'trillion$', '', 'i'), '[$,%]', '', 'g') AS DOUBLE) IS NULL,
    true) AS failed
  FROM indicator_obs
),
counted AS (
  SELECT 'ledger_months' AS check, count(*) AS examined, count(*) FILTER (WHERE month_start IS NULL) AS failures FROM ledger_parsed
  UNION ALL SELECT 'ledger_ties', count(*), count(*) FILTER (WHERE c.month IS NULL)
    FROM months m LEFT JOIN current_ledger c ON c.firm_id = m.firm_id AND c.month = m.month_start
  UNION ALL SELECT 'ledger_gaps', count(*), count(*) FILTER (WHERE failed) FROM gaps
  UNION ALL SELECT 'schedule_firms', count(*), count(*) FILTER (WHERE f.firm_id IS NULL)
    FROM contract_schedule s LEFT JOIN firms f ON f.firm_id = s.firm_id
  UNION ALL SELECT 'plan_labels', count(*), count(*) FILTER (WHERE label_month IS DISTINCT FROM closing_month) FROM snap_rows
  UNION ALL SELECT 'plan_current', count(*), count(*) FILTER (WHERE h.firm_id IS NULL)
    FROM anchors a LEFT JOIN history h ON h.firm_id = a.firm_id AND h.kind = 'profit' AND h.closing_month = a.anchor
  UNION ALL SELECT 'plan_sheets', count(*), count(*) FILTER (WHERE failed) FROM sheets
  UNION ALL SELECT 'indicator_values', count(*), count(*) FILTER (WHERE failed) FROM indicators
)
SELECT *, failures = 0 AS passed FROM counted

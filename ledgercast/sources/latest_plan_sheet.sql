WITH firms_wb AS (SELECT DISTINCT firm_id FROM workbook_cells),
sheets AS (
  SELECT DISTINCT firm_id, sheet,
    make_date(2000 + CAST(substr(sheet, 4, 2) AS INT), CAST(substr(sheet, 1, 2) AS INT), 1) AS sheet_month
  FROM workbook_cells
),
e AS (SELECT firm_id, DATE '2026-09-01' AS expected_month FROM firms_wb),
cand AS (
  SELECT e.firm_id, e.expected_month, s.sheet, s.sheet_month,
    CASE WHEN s.sheet_month = e.expected_month THEN 0
         WHEN date_diff('month', s.sheet_month, e.expected_month) BETWEEN 1 AND 5
           THEN date_diff('month', s.sheet_month, e.expected_month) END AS priority
  FROM e LEFT JOIN sheets s USING (firm_id)
),
best AS (
  SELECT firm_id, expected_month, min(priority) AS p, arg_min(sheet, priority) AS sheet,
    arg_min(sheet_month, priority) AS sheet_month
  FROM cand WHERE priority IS NOT NULL GROUP BY firm_id, expected_month
)
SELECT e.firm_id, e.expected_month, b.sheet, b.sheet_month,
  CASE WHEN b.p = 0 THEN 'expected' WHEN b.p IS NOT NULL THEN 'older' ELSE 'missing' END AS status
FROM e LEFT JOIN best b USING (firm_id)

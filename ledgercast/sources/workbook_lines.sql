-- Plan workbook layout: distinct cells, subtotal rows, numbered horizon columns and job lines.
wb AS (SELECT DISTINCT ON (firm_id, sheet, row_no, col_no) * FROM workbook_cells),
markers AS (
  SELECT firm_id, sheet,
    min(row_no) FILTER (WHERE upper(trim(text)) = 'ACTIVE PROJECTS G.P.') AS active_row,
    min(row_no) FILTER (WHERE upper(trim(text)) = 'MARKETING PROJECTS G.P.') AS marketing_row
  FROM wb WHERE col_no = 1 GROUP BY firm_id, sheet
),
good_sheets AS (SELECT * FROM markers WHERE active_row IS NOT NULL AND marketing_row IS NOT NULL),
dropped AS (
  SELECT firm_id, sheet, col_no FROM wb WHERE row_no = 1 AND upper(trim(text)) LIKE 'YEAR%'
),
horizon_cols AS (
  SELECT * FROM (
    SELECT h.firm_id, h.sheet, h.col_no, h.date AS month_end,
      row_number() OVER (PARTITION BY h.firm_id, h.sheet ORDER BY h.col_no) AS horizon
    FROM wb h
    WHERE h.row_no = 2 AND h.date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dropped d WHERE d.firm_id = h.firm_id AND d.sheet = h.sheet AND d.col_no = h.col_no)
  ) WHERE horizon <= 15
),
jobs AS (
  SELECT c.firm_id, c.sheet, c.row_no, c.text AS project,
    CASE WHEN c.row_no BETWEEN 4 AND g.active_row - 2 THEN 'active'
         WHEN c.row_no = g.active_row - 1 THEN 'other'
         WHEN c.row_no BETWEEN g.active_row + 2 AND g.marketing_row - 2 THEN 'marketing' END AS section
  FROM wb c JOIN good_sheets g USING (firm_id, sheet)
  WHERE c.col_no = 1 AND c.text IS NOT NULL
),
lines AS (
  SELECT j.firm_id, j.sheet,
    make_date(2000 + CAST(substr(j.sheet, 4, 2) AS INT), CAST(substr(j.sheet, 1, 2) AS INT), 1) AS closing_month,
    j.section, CAST(j.row_no AS INT) AS row_no, j.project, f.number AS fee, CAST(h.horizon AS INT) AS horizon,
    h.month_end, v.number AS gp
  FROM jobs j
  JOIN horizon_cols h ON h.firm_id = j.firm_id AND h.sheet = j.sheet
  LEFT JOIN wb f ON f.firm_id = j.firm_id AND f.sheet = j.sheet AND f.row_no = j.row_no AND f.col_no = 2
  LEFT JOIN wb v ON v.firm_id = j.firm_id AND v.sheet = j.sheet AND v.row_no = j.row_no AND v.col_no = h.col_no
  WHERE j.section IS NOT NULL
)

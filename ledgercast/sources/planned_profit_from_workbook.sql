-- include: workbook_lines
SELECT h.firm_id, h.sheet,
  make_date(2000 + CAST(substr(h.sheet, 4, 2) AS INT), CAST(substr(h.sheet, 1, 2) AS INT), 1) AS closing_month,
  CAST(h.horizon AS INT) AS horizon, a.number AS active_subtotal, m.number AS marketing_subtotal,
  coalesce(a.number, 0) + coalesce(m.number, 0) AS planned_profit
FROM horizon_cols h JOIN good_sheets g USING (firm_id, sheet)
LEFT JOIN wb a ON a.firm_id = h.firm_id AND a.sheet = h.sheet AND a.row_no = g.active_row AND a.col_no = h.col_no
LEFT JOIN wb m ON m.firm_id = h.firm_id AND m.sheet = h.sheet AND m.row_no = g.marketing_row AND m.col_no = h.col_no

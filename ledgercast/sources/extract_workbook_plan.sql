-- include: workbook_lines
SELECT firm_id, sheet, closing_month, section, row_no, project, fee, horizon, month_end, gp FROM lines

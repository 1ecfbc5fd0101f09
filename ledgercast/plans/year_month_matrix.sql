-- include: current_ledger
SELECT firm_id, CAST(year(month) AS INT) AS year,
  avg(profit) FILTER (WHERE month(month) = 1) AS m01, avg(profit) FILTER (WHERE month(month) = 2) AS m02,
  avg(profit) FILTER (WHERE month(month) = 3) AS m03, avg(profit) FILTER (WHERE month(month) = 4) AS m04,
  avg(profit) FILTER (WHERE month(month) = 5) AS m05, avg(profit) FILTER (WHERE month(month) = 6) AS m06,
  avg(profit) FILTER (WHERE month(month) = 7) AS m07, avg(profit) FILTER (WHERE month(month) = 8) AS m08,
  avg(profit) FILTER (WHERE month(month) = 9) AS m09, avg(profit) FILTER (WHERE month(month) = 10) AS m10,
  avg(profit) FILTER (WHERE month(month) = 11) AS m11, avg(profit) FILTER (WHERE month(month) = 12) AS m12
FROM current_ledger WHERE NOT is_placeholder
GROUP BY firm_id, year(month)

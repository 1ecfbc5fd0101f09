-- include: current_ledger
, rows_p AS (SELECT * FROM current_ledger WHERE NOT is_placeholder AND profit IS NOT NULL)
SELECT firm_id, month, profit,
  profit / nullif(lag(profit) OVER (PARTITION BY firm_id, month(month) ORDER BY month), 0) - 1 AS growth,
  CASE WHEN count(profit) OVER w3 = 3 THEN avg(profit) OVER w3 END AS ma3,
  CASE WHEN count(profit) OVER w12 = 12 THEN avg(profit) OVER w12 END AS ma12
FROM rows_p
WINDOW w3 AS (PARTITION BY firm_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
  w12 AS (PARTITION BY firm_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)

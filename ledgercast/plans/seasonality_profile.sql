-- include: current_ledger
, rows_p AS (SELECT * FROM current_ledger WHERE NOT is_placeholder AND profit IS NOT NULL),
g AS (
  SELECT firm_id, CAST(month(month) AS INT) AS month_of_year, count(*) AS n, avg(profit) AS mean,
    CASE WHEN count(*) >= 2 THEN round_even(stddev_samp(profit), 2) END AS std
  FROM rows_p GROUP BY firm_id, month(month)
)
SELECT firm_id, month_of_year, n, mean, std,
  CASE WHEN std IS NOT NULL AND round_even(mean, 2) <> 0 THEN round_even(std / round_even(mean, 2), 3) END AS variation
FROM g

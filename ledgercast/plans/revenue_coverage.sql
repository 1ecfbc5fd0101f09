-- include: current_ledger seasonal_forecast
, newest AS (
  SELECT firm_id, contract, month, scheduled_revenue,
    coalesce(first_value(probability) OVER (PARTITION BY firm_id, contract ORDER BY seq DESC), 100) AS chance
  FROM contract_schedule
  QUALIFY row_number() OVER (PARTITION BY firm_id, contract, month ORDER BY seq DESC) = 1
),
work AS (
  SELECT firm_id, month, sum(scheduled_revenue) FILTER (chance = 100) AS contracted,
    sum(scheduled_revenue * chance / 100) FILTER (chance >= 0 AND chance < 100) AS pursued
  FROM newest GROUP BY firm_id, month
)
SELECT f.firm_id, f.month, f.forecast, coalesce(contracted, 0) AS contracted, coalesce(pursued, 0) AS pursued,
  f.forecast - coalesce(contracted, 0) - coalesce(pursued, 0) AS to_find, coalesce(contracted, 0) / nullif(f.forecast, 0) AS coverage
FROM forecast f LEFT JOIN work w ON w.firm_id = f.firm_id AND w.month = f.month

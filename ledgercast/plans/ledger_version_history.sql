-- include: current_ledger
, distinct_loads AS (
  SELECT DISTINCT firm_id, month_start AS month, loaded_at, revenue, new_work, backlog, profit,
    {'a': revenue, 'b': new_work, 'c': backlog, 'd': backlog_margin, 'e': profit, 'f': total_profit,
     'g': profit_backlog, 'h': new_work_profit, 'i': new_work_profit_avg, 'j': const_12m,
     'k': revenue_budget, 'l': profit_budget} AS figures
  FROM ledger_parsed WHERE month_start IS NOT NULL
),
placed AS (
  SELECT * FROM distinct_loads QUALIFY count(*) OVER (PARTITION BY firm_id, month, loaded_at) = 1
),
opened AS (
  SELECT * FROM placed
  QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY firm_id, month ORDER BY loaded_at)
)
SELECT firm_id, month, CAST(row_number() OVER w AS INT) AS version, loaded_at AS valid_from,
  lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current,
  revenue, new_work, backlog, profit,
  revenue - lag(revenue) OVER w AS revenue_change, profit - lag(profit) OVER w AS profit_change
FROM opened WINDOW w AS (PARTITION BY firm_id, month ORDER BY loaded_at)

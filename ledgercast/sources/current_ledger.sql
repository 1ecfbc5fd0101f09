-- Current ledger: newest load per firm-month, exact repeats once, tied newest loads left out.
ledger_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(substr(month, 1, 7), '^[0-9]{4}-(0[1-9]|1[0-2])$')
      THEN make_date(CAST(substr(month, 1, 4) AS INT), CAST(substr(month, 6, 2) AS INT), 1) END AS month_start
  FROM firm_ledger
),
ledger_distinct AS (SELECT DISTINCT * FROM ledger_parsed WHERE month_start IS NOT NULL),
ledger_ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY firm_id, month_start) AS revisions,
    max(loaded_at) OVER (PARTITION BY firm_id, month_start) AS newest,
    count(*) OVER (PARTITION BY firm_id, month_start, loaded_at) AS same_time
  FROM ledger_distinct
),
current_ledger AS (
  SELECT firm_id, month_start AS month, revenue, new_work, backlog, backlog_margin, profit,
    total_profit, profit_backlog, new_work_profit, new_work_profit_avg, const_12m, loaded_at,
    coalesce(revenue IN (0, 1), false) AS is_placeholder, CAST(revisions AS INT) AS revisions
  FROM ledger_ranked
  WHERE loaded_at = newest AND same_time = 1
  -- a tie where every distinct row at the newest load differs only elsewhere is caught by same_time
),
kept AS (
  SELECT * FROM current_ledger WHERE revenue IS NOT NULL AND revenue NOT IN (0, 1)
)

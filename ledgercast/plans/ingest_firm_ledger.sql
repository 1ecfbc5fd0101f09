-- include: current_ledger
SELECT firm_id, month, revenue, new_work, backlog, backlog_margin, profit, total_profit, profit_backlog,
  new_work_profit, new_work_profit_avg, const_12m, loaded_at, is_placeholder, revisions
FROM current_ledger

-- include: current_ledger seasonal_forecast
SELECT firm_id, anchor_month, ledger_backlog, live_backlog, backlog, CAST(lines AS BIGINT) AS lines FROM patched

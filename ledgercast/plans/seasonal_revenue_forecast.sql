-- include: current_ledger seasonal_forecast
SELECT firm_id, month, step, base, mean_growth, forecast FROM forecast

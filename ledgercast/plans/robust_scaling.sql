-- include: current_ledger seasonal_forecast model_rows
  SELECT firm_id, 'last_month_revenue' AS feature, quantile_cont(last_month_revenue, 0.5) AS median, quantile_cont(last_month_revenue, 0.25) AS p25,
    quantile_cont(last_month_revenue, 0.75) AS p75,
    CASE WHEN quantile_cont(last_month_revenue, 0.75) - quantile_cont(last_month_revenue, 0.25) = 0 THEN 1 ELSE quantile_cont(last_month_revenue, 0.75) - quantile_cont(last_month_revenue, 0.25) END AS iqr,
    min(last_month_revenue) AS min, max(last_month_revenue) AS max,
    CASE WHEN max(last_month_revenue) - min(last_month_revenue) = 0 THEN 1 ELSE max(last_month_revenue) - min(last_month_revenue) END AS range
  FROM model_rows GROUP BY firm_id
UNION ALL
  SELECT firm_id, 'rolling_revenue' AS feature, quantile_cont(rolling_revenue, 0.5) AS median, quantile_cont(rolling_revenue, 0.25) AS p25,
    quantile_cont(rolling_revenue, 0.75) AS p75,
    CASE WHEN quantile_cont(rolling_revenue, 0.75) - quantile_cont(rolling_revenue, 0.25) = 0 THEN 1 ELSE quantile_cont(rolling_revenue, 0.75) - quantile_cont(rolling_revenue, 0.25) END AS iqr,
    min(rolling_revenue) AS min, max(rolling_revenue) AS max,
    CASE WHEN max(rolling_revenue) - min(rolling_revenue) = 0 THEN 1 ELSE max(rolling_revenue) - min(rolling_revenue) END AS range
  FROM model_rows GROUP BY firm_id
UNION ALL
  SELECT firm_id, 'rolling_new_work' AS feature, quantile_cont(rolling_new_work, 0.5) AS median, quantile_cont(rolling_new_work, 0.25) AS p25,
    quantile_cont(rolling_new_work, 0.75) AS p75,
    CASE WHEN quantile_cont(rolling_new_work, 0.75) - quantile_cont(rolling_new_work, 0.25) = 0 THEN 1 ELSE quantile_cont(rolling_new_work, 0.75) - quantile_cont(rolling_new_work, 0.25) END AS iqr,
    min(rolling_new_work) AS min, max(rolling_new_work) AS max,
    CASE WHEN max(rolling_new_work) - min(rolling_new_work) = 0 THEN 1 ELSE max(rolling_new_work) - min(rolling_new_work) END AS range
  FROM model_rows GROUP BY firm_id
UNION ALL
  SELECT firm_id, 'rolling_backlog' AS feature, quantile_cont(rolling_backlog, 0.5) AS median, quantile_cont(rolling_backlog, 0.25) AS p25,
    quantile_cont(rolling_backlog, 0.75) AS p75,
    CASE WHEN quantile_cont(rolling_backlog, 0.75) - quantile_cont(rolling_backlog, 0.25) = 0 THEN 1 ELSE quantile_cont(rolling_backlog, 0.75) - quantile_cont(rolling_backlog, 0.25) END AS iqr,
    min(rolling_backlog) AS min, max(rolling_backlog) AS max,
    CASE WHEN max(rolling_backlog) - min(rolling_backlog) = 0 THEN 1 ELSE max(rolling_backlog) - min(rolling_backlog) END AS range
  FROM model_rows GROUP BY firm_id

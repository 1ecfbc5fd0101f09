-- include: current_ledger seasonal_forecast model_rows
  SELECT firm_id, 'last_month_revenue' AS feature, count(*) AS n, avg(last_month_revenue) AS mean,
    CASE WHEN stddev_pop(last_month_revenue) = 0 THEN 1 ELSE stddev_pop(last_month_revenue) END AS scale
  FROM model_rows GROUP BY firm_id
UNION ALL
  SELECT firm_id, 'rolling_revenue' AS feature, count(*) AS n, avg(rolling_revenue) AS mean,
    CASE WHEN stddev_pop(rolling_revenue) = 0 THEN 1 ELSE stddev_pop(rolling_revenue) END AS scale
  FROM model_rows GROUP BY firm_id
UNION ALL
  SELECT firm_id, 'rolling_new_work' AS feature, count(*) AS n, avg(rolling_new_work) AS mean,
    CASE WHEN stddev_pop(rolling_new_work) = 0 THEN 1 ELSE stddev_pop(rolling_new_work) END AS scale
  FROM model_rows GROUP BY firm_id
UNION ALL
  SELECT firm_id, 'rolling_backlog' AS feature, count(*) AS n, avg(rolling_backlog) AS mean,
    CASE WHEN stddev_pop(rolling_backlog) = 0 THEN 1 ELSE stddev_pop(rolling_backlog) END AS scale
  FROM model_rows GROUP BY firm_id

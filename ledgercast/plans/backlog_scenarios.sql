-- include: current_ledger seasonal_forecast
, scenarios(scenario, delay, share) AS (VALUES ('expected', 0, 1.0), ('late', 3, 1.0), ('lean', 0, 0.5), ('late_lean', 3, 0.5)),
firsts AS (SELECT * FROM contract_schedule QUALIFY row_number() OVER (PARTITION BY contract ORDER BY seq) = 1),
awarded AS (
  SELECT f.firm_id, f.month, f.amount * f.probability / 100 AS worth, coalesce(f.month > a.anchor AND f.probability < 100, false) AS is_open
  FROM firsts f JOIN anchors a USING (firm_id)
),
moved AS (
  SELECT firm_id, scenario, CAST(CASE WHEN is_open THEN month + to_months(delay) ELSE month END AS DATE) AS month,
    sum(CASE WHEN is_open THEN worth * CAST(share AS DOUBLE) ELSE worth END) AS awards
  FROM awarded CROSS JOIN scenarios GROUP BY ALL
),
rolled AS (
  SELECT f.firm_id, s.scenario, f.month, f.forecast, coalesce(m.awards, 0) AS awards,
    CASE WHEN count(*) FILTER (WHERE f.forecast IS NULL) OVER w = 0
      THEN p.backlog + sum(coalesce(m.awards, 0) - f.forecast) OVER w END AS balance
  FROM forecast f CROSS JOIN scenarios s JOIN patched p ON p.firm_id = f.firm_id
  LEFT JOIN moved m ON m.firm_id = f.firm_id AND m.scenario = s.scenario AND m.month = f.month
  WINDOW w AS (PARTITION BY f.firm_id, s.scenario ORDER BY f.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.firm_id, r.scenario, r.month, r.forecast, r.awards, r.balance, e.balance - r.balance AS shortfall, r.balance <= 0 AS out_of_work
FROM rolled r JOIN rolled e ON e.firm_id = r.firm_id AND e.month = r.month AND e.scenario = 'expected'

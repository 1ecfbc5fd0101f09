-- include: current_ledger seasonal_forecast replayed_pairs
, past AS (
  SELECT firm_id, lead, count(*) AS n, quantile_cont(actual / forecast, 0.1) AS low, quantile_cont(actual / forecast, 0.9) AS high
  FROM replayed_pairs WHERE forecast <> 0 GROUP BY firm_id, lead
)
SELECT f.firm_id, f.month, f.step, f.forecast, coalesce(p.n, 0) AS n,
  CASE WHEN f.forecast * p.low IS NOT NULL THEN least(f.forecast * p.low, f.forecast * p.high) END AS low,
  CASE WHEN f.forecast * p.low IS NOT NULL THEN greatest(f.forecast * p.low, f.forecast * p.high) END AS high
FROM forecast f LEFT JOIN past p ON p.firm_id = f.firm_id AND p.lead = f.step

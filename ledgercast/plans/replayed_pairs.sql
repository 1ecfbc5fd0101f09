-- Every past forecast made again from the months known at its origin, where the outcome is known.
replayed_pairs AS (
  SELECT firm_id, origin, lead, month, actual, base, base * (1 + mean_growth) AS forecast FROM (
    SELECT o.firm_id, o.month AS origin, CAST(s.lead AS INT) AS lead, t.month, any_value(t.revenue) AS actual,
      arg_max(g.revenue, g.month) AS base, avg(g.growth) AS mean_growth
    FROM kept o CROSS JOIN range(1, 13) AS s(lead)
    JOIN kept t ON t.firm_id = o.firm_id AND t.month = o.month + to_months(s.lead)
    JOIN kept_growth g ON g.firm_id = o.firm_id AND g.month <= o.month AND g.moy = month(t.month)
    GROUP BY o.firm_id, o.month, s.lead, t.month
  ) WHERE mean_growth IS NOT NULL
)

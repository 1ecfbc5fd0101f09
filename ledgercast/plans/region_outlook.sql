-- include: current_ledger seasonal_forecast schedule_coded
, horizon AS (SELECT max(anchor) AS latest FROM anchors),
work AS (SELECT firm_id, month, sum(probable) AS probable FROM probable GROUP BY firm_id, month),
balances AS (
  SELECT f.firm_id, f.month, f.forecast, coalesce(w.probable, 0) AS probable,
    CASE WHEN count(*) FILTER (WHERE f.forecast IS NULL) OVER firm = 0
      THEN greatest(p.backlog + sum(coalesce(w.probable, 0) - f.forecast) OVER firm, 0) END AS projected
  FROM forecast f LEFT JOIN work w ON w.firm_id = f.firm_id AND w.month = f.month LEFT JOIN patched p ON p.firm_id = f.firm_id
  WINDOW firm AS (PARTITION BY f.firm_id ORDER BY f.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sides AS (
  SELECT firm_id, month,
    CASE WHEN count(*) FILTER (WHERE bonded) > 0 THEN sum(scheduled_revenue) FILTER (WHERE bonded) ELSE 0 END AS bonded,
    CASE WHEN count(*) FILTER (WHERE NOT bonded) > 0 THEN sum(scheduled_revenue) FILTER (WHERE NOT bonded) ELSE 0 END AS unbonded
  FROM schedule_coded WHERE bonded IS NOT NULL GROUP BY firm_id, month
),
bonded AS (
  SELECT f.firm_id, f.month, f.forecast * (s.bonded / nullif(s.bonded + s.unbonded, 0)) AS part
  FROM forecast f JOIN sides s ON s.firm_id = f.firm_id AND s.month = f.month
),
opening AS (
  SELECT s.firm_id, sum(s.backlog) AS opening FROM schedule_coded s
  JOIN anchors a ON a.firm_id = s.firm_id AND a.anchor = s.month WHERE s.bonded GROUP BY s.firm_id
),
surety AS (
  SELECT b.firm_id, b.month, b.part, CASE WHEN count(*) FILTER (WHERE b.part IS NULL) OVER firm = 0
    THEN coalesce(m.bonding_ceiling, 700000000.0) - coalesce(o.opening, 0) + sum(b.part) OVER firm END AS capacity
  FROM bonded b LEFT JOIN opening o ON o.firm_id = b.firm_id LEFT JOIN firms m ON m.firm_id = b.firm_id
  WINDOW firm AS (PARTITION BY b.firm_id ORDER BY b.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ratios AS (
  SELECT segment_code, sum(ratio) AS ratio FROM (
    SELECT DISTINCT CASE upper(trim(segment)) WHEN 'GOVERNMENT' THEN 'DoD' WHEN 'US POSTAL SERVICE' THEN 'USPS'
      WHEN 'DISTRIBUTION CENTER' THEN 'DC' WHEN 'HEALTHCARE' THEN 'HC' WHEN 'LAS VEGAS' THEN 'LV' WHEN 'ST. LOUIS' THEN 'STL'
      ELSE 'Other' END AS segment_code, role, ratio
    FROM staff_ratios
  ) GROUP BY segment_code
),
staff AS (
  SELECT s.firm_id, s.month, sum(r.ratio) AS head_count
  FROM schedule_coded s LEFT JOIN ratios r ON r.segment_code = s.segment_code
  WHERE s.scheduled_revenue <> 0 AND s.segment_code IS NOT NULL GROUP BY s.firm_id, s.month
),
rows_of_firms AS (
  SELECT m.region, b.month, b.forecast, b.probable, b.projected, s.part, s.capacity, h.head_count
  FROM balances b JOIN horizon z ON b.month > z.latest AND b.month <= z.latest + to_months(12)
  LEFT JOIN firms m ON m.firm_id = b.firm_id
  LEFT JOIN surety s ON s.firm_id = b.firm_id AND s.month = b.month
  LEFT JOIN staff h ON h.firm_id = b.firm_id AND h.month = b.month
)
SELECT CASE WHEN grouping(region) = 1 THEN 'all' ELSE 'region' END AS level, region, month, count(*) AS firms,
  sum(forecast) AS forecast, sum(probable) AS probable, sum(projected) AS projected_backlog,
  count(*) FILTER (WHERE projected IS NULL) AS unknown_backlog, sum(part) AS bonded_forecast,
  count(*) FILTER (WHERE capacity < 0) AS over_limit, sum(head_count) AS head_count
FROM rows_of_firms GROUP BY GROUPING SETS ((region, month), (month))

WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches(substr(month, 1, 7), '^[0-9]{4}-(0[1-9]|1[0-2])$')
      THEN make_date(CAST(substr(month, 1, 4) AS INT), CAST(substr(month, 6, 2) AS INT), 1) END AS m
  FROM firm_ledger
)
SELECT firm_id, count(*) AS rows, count(*) FILTER (WHERE m IS NULL) AS unparsed,
  count(DISTINCT m) AS months, count(*) - count(*) FILTER (WHERE m IS NULL) - count(DISTINCT m) AS repeated_months,
  min(m) AS first_month, max(m) AS last_month,
  count(*) FILTER (WHERE m IS NOT NULL AND revenue IN (0, 1)) AS placeholder_rows,
  count(*) FILTER (WHERE m IS NOT NULL AND loaded_at > CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 30 DAY) AS late_rows
FROM p GROUP BY firm_id

WITH parsed AS (
  SELECT indicator,
    coalesce(
      try_strptime(trim(observed), '%Y-%m-%d'), try_strptime(trim(observed), '%m/%d/%Y'),
      try_strptime(trim(observed), '%B %d, %Y'), try_strptime(trim(observed), '%b %d, %Y'),
      try_strptime(trim(observed), '%B %Y'), try_strptime(trim(observed), '%b %Y')
    )::DATE AS d,
    regexp_replace(regexp_replace(regexp_replace(value, '\s', '', 'g'), '(?i)trillion$', ''), '[$,%]', '', 'g') AS v
  FROM indicator_obs
),
obs AS (
  SELECT indicator, d, CAST(v AS DOUBLE) AS value FROM parsed
  WHERE d IS NOT NULL AND regexp_matches(v, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
),
monthly AS (
  SELECT indicator, date_trunc('month', d)::DATE AS month, arg_max(value, (d, value)) AS value
  FROM obs GROUP BY indicator, date_trunc('month', d)
),
grid AS (
  SELECT i.indicator, m.month::DATE AS month
  FROM (VALUES ('GDP'), ('PRIME'), ('CPI')) i(indicator)
  CROSS JOIN generate_series(DATE '2004-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) m(month)
),
j AS (
  SELECT g.indicator, g.month, mo.value FROM grid g LEFT JOIN monthly mo USING (indicator, month)
)
SELECT indicator, month,
  coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY indicator ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(value IGNORE NULLS) OVER (PARTITION BY indicator ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS value,
  value IS NOT NULL AS observed
FROM j

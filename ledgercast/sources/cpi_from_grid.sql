WITH cells AS (
  SELECT year, m, trim(text) AS t FROM (
    SELECT year, 1 AS m, jan AS text FROM price_index_grid UNION ALL SELECT year, 2, feb FROM price_index_grid
    UNION ALL SELECT year, 3, mar FROM price_index_grid UNION ALL SELECT year, 4, apr FROM price_index_grid
    UNION ALL SELECT year, 5, may FROM price_index_grid UNION ALL SELECT year, 6, june FROM price_index_grid
    UNION ALL SELECT year, 7, july FROM price_index_grid UNION ALL SELECT year, 8, aug FROM price_index_grid
    UNION ALL SELECT year, 9, sep FROM price_index_grid UNION ALL SELECT year, 10, oct FROM price_index_grid
    UNION ALL SELECT year, 11, nov FROM price_index_grid UNION ALL SELECT year, 12, dec FROM price_index_grid
  )
),
v AS (
  SELECT make_date(CAST(year AS INT), m, 1) AS month, CAST(t AS DOUBLE) AS cpi
  FROM cells WHERE regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
)
SELECT a.month, a.cpi, 100 * (a.cpi / b.cpi - 1) AS change_pct
FROM v a LEFT JOIN v b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)

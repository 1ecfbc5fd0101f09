-- Revenue feature rows and model rows (revenue present, not the December marker, features present).
f AS (
  SELECT firm_id, month, revenue, new_work, backlog,
    lag(revenue) OVER w AS last_month_revenue,
    CASE WHEN count(revenue) OVER wb = 12 THEN sum(revenue) OVER wb END AS rolling_revenue,
    CASE WHEN count(new_work) OVER wb = 12 THEN sum(new_work) OVER wb END AS rolling_new_work,
    CASE WHEN count(backlog) OVER wb = 12 THEN avg(backlog) OVER wb END AS rolling_backlog,
    CASE WHEN count(revenue) OVER wf12 = 12 AND row_number() OVER w >= 12 THEN sum(revenue) OVER wf12 END AS next12,
    CASE WHEN count(revenue) OVER wf15 = 15 AND row_number() OVER w >= 15 THEN sum(revenue) OVER wf15 END AS next15
  FROM current_ledger
  WINDOW w AS (PARTITION BY firm_id ORDER BY month),
    wb AS (PARTITION BY firm_id ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
    wf12 AS (PARTITION BY firm_id ORDER BY month ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING),
    wf15 AS (PARTITION BY firm_id ORDER BY month ROWS BETWEEN 1 FOLLOWING AND 15 FOLLOWING)
),
k AS (SELECT *, max(month) OVER (PARTITION BY firm_id) AS latest FROM f WHERE revenue IS NULL OR revenue <> 0),
feature_rows AS (
SELECT k.firm_id, k.month, CAST(year(k.month) AS INT) AS year, CAST(month(k.month) AS INT) AS month_of_year,
  k.revenue, k.new_work,
  CASE WHEN k.month = k.latest AND p.live_backlog IS NOT NULL THEN p.live_backlog ELSE k.backlog END AS backlog,
  k.last_month_revenue, k.rolling_revenue, k.rolling_new_work, k.rolling_backlog, k.next12, k.next15
FROM k LEFT JOIN patched p ON p.firm_id = k.firm_id
),
model_rows AS (
  SELECT * FROM feature_rows WHERE revenue IS NOT NULL AND revenue <> 1
    AND last_month_revenue IS NOT NULL AND rolling_revenue IS NOT NULL
    AND rolling_new_work IS NOT NULL AND rolling_backlog IS NOT NULL
)

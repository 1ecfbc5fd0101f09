WITH s AS (
  SELECT firm_id, kind, make_date(year, month, 1) AS closing_month, plan, written_at,
    row_number() OVER (PARTITION BY firm_id, kind, make_date(year, month, 1) ORDER BY written_at ASC, plan[1] DESC NULLS LAST, plan[2] DESC NULLS LAST, plan[3] DESC NULLS LAST, plan[4] DESC NULLS LAST, plan[5] DESC NULLS LAST, plan[6] DESC NULLS LAST, plan[7] DESC NULLS LAST, plan[8] DESC NULLS LAST, plan[9] DESC NULLS LAST, plan[10] DESC NULLS LAST, plan[11] DESC NULLS LAST, plan[12] DESC NULLS LAST, plan[13] DESC NULLS LAST, plan[14] DESC NULLS LAST, plan[15] DESC NULLS LAST) AS rn
  FROM plan_snapshots
)
SELECT firm_id, kind, closing_month, plan,
  coalesce(list_sum(plan[1:12]), 0) AS sum12,
    coalesce(list_sum(plan[1:13]), 0) AS sum13,
    coalesce(list_sum(plan[1:14]), 0) AS sum14,
    coalesce(list_sum(plan[1:15]), 0) AS sum15,
  written_at
FROM s WHERE rn = 1

-- Plan snapshot history, last write wins, label mismatches left out.
snap_rows AS (
  SELECT *, make_date(year, month, 1) AS closing_month,
    CASE WHEN regexp_matches(regexp_replace(label, '\s+', '', 'g'), '^(0?[1-9]|1[0-2]),[0-9]{4}$')
      THEN make_date(CAST(split_part(regexp_replace(label, '\s+', '', 'g'), ',', 2) AS INT),
                     CAST(split_part(regexp_replace(label, '\s+', '', 'g'), ',', 1) AS INT), 1) END AS label_month
  FROM plan_snapshots
),
snap_ok AS (SELECT * FROM snap_rows WHERE label_month IS NOT NULL AND label_month = closing_month),
snap_versions AS (
  SELECT firm_id, kind, closing_month, count(DISTINCT plan) AS versions FROM snap_ok GROUP BY ALL
),
snap_best AS (
  SELECT * FROM (
    SELECT firm_id, kind, closing_month, plan, written_at,
      row_number() OVER (PARTITION BY firm_id, kind, closing_month ORDER BY written_at DESC, plan[1] DESC NULLS LAST, plan[2] DESC NULLS LAST, plan[3] DESC NULLS LAST, plan[4] DESC NULLS LAST, plan[5] DESC NULLS LAST, plan[6] DESC NULLS LAST, plan[7] DESC NULLS LAST, plan[8] DESC NULLS LAST, plan[9] DESC NULLS LAST, plan[10] DESC NULLS LAST, plan[11] DESC NULLS LAST, plan[12] DESC NULLS LAST, plan[13] DESC NULLS LAST, plan[14] DESC NULLS LAST, plan[15] DESC NULLS LAST) AS rn
    FROM snap_ok
  ) WHERE rn = 1
),
history AS (
  SELECT b.firm_id, b.kind, b.closing_month, b.plan,
    coalesce(list_sum(plan[1:12]), 0) AS sum12,
    coalesce(list_sum(plan[1:13]), 0) AS sum13,
    coalesce(list_sum(plan[1:14]), 0) AS sum14,
    coalesce(list_sum(plan[1:15]), 0) AS sum15,
    b.written_at, CAST(v.versions AS INT) AS versions,
    CASE WHEN v.versions = 1 THEN 'inserted' ELSE 'updated' END AS status
  FROM snap_best b JOIN snap_versions v USING (firm_id, kind, closing_month)
),
plan_long AS (
  SELECT h.firm_id, h.kind, h.closing_month, CAST(g.h AS INT) AS horizon,
    CAST(h.closing_month + to_months(g.h) AS DATE) AS target_month, h.plan[g.h] AS planned
  FROM history h CROSS JOIN range(1, 16) AS g(h)
)

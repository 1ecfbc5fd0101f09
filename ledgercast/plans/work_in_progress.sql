-- include: current_ledger schedule_coded
, anchor AS (SELECT firm_id, max(month) AS anchor FROM kept GROUP BY firm_id),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY firm_id, contract ORDER BY seq DESC) AS age
  FROM schedule_coded
  QUALIFY row_number() OVER (PARTITION BY firm_id, contract, month ORDER BY seq DESC) = 1
),
sums AS (
  SELECT firm_id, contract, anchor, min(month) AS first_month, max(month) AS last_month,
    coalesce(sum(scheduled_revenue) FILTER (month <= anchor), 0) AS earned,
    coalesce(sum(scheduled_revenue) FILTER (month > anchor), 0) AS remaining
  FROM newest JOIN anchor USING (firm_id) GROUP BY ALL
)
SELECT firm_id, contract, segment_code, bonded, first_month, last_month,
  CASE WHEN first_month > anchor THEN 'not_started' WHEN last_month <= anchor THEN 'finished' ELSE 'active' END AS status,
  amount, earned, remaining, 100 * earned / nullif(earned + remaining, 0) AS percent_complete,
  round(amount - earned - remaining, 2) AS unscheduled
FROM sums JOIN (SELECT * FROM newest WHERE age = 1) USING (firm_id, contract)
WHERE probability IS NULL OR probability = 100

-- include: schedule_coded
SELECT firm_id, month, segment_code, bonded, count(*) AS rows, count(DISTINCT contract) AS contracts,
  coalesce(sum(scheduled_revenue), 0) AS scheduled_revenue, coalesce(sum(backlog), 0) AS backlog,
  coalesce(sum(weighted_amount), 0) AS weighted
FROM schedule_coded
WHERE segment_code IS NOT NULL AND bonded IS NOT NULL
GROUP BY firm_id, month, segment_code, bonded

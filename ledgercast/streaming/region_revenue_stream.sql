-- include: current_ledger
SELECT f.region, c.month, count(DISTINCT c.firm_id) AS firms, coalesce(sum(c.revenue), 0) AS revenue,
  coalesce(sum(c.new_work), 0) AS new_work, coalesce(sum(c.backlog), 0) AS backlog
FROM current_ledger c LEFT JOIN firms f ON f.firm_id = c.firm_id
WHERE NOT c.is_placeholder
GROUP BY f.region, c.month

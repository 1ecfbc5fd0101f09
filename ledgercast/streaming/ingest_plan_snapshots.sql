-- include: plan_history
SELECT firm_id, kind, closing_month, plan, sum12, sum13, sum14, sum15, written_at, versions, status FROM history

-- include: schedule_coded
SELECT seq, firm_id, contract, month, segment_code, bonded, amount, probability, scheduled_revenue, backlog,
  weighted_amount,
  seq > min(seq) OVER (PARTITION BY contract, month) AS is_repeat,
  seq = min(seq) OVER (PARTITION BY contract) AS is_first
FROM schedule_coded

-- include: plan_history complete_history
SELECT * FROM complete_history

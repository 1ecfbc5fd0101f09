-- include: schedule_coded
SELECT firm_id, month, segment_code, probable, contracts FROM probable

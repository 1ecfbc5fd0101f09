-- Contract schedule with segment codes and weighted amounts.
schedule_coded AS (
  SELECT *,
    CASE
      WHEN segment IS NULL OR trim(segment) = '' THEN NULL
      WHEN upper(trim(segment)) = 'GOVERNMENT' THEN 'DoD'
      WHEN upper(trim(segment)) = 'US POSTAL SERVICE' THEN 'USPS'
      WHEN upper(trim(segment)) = 'DISTRIBUTION CENTER' THEN 'DC'
      WHEN upper(trim(segment)) = 'HEALTHCARE' THEN 'HC'
      WHEN upper(trim(segment)) = 'LAS VEGAS' THEN 'LV'
      WHEN upper(trim(segment)) = 'ST. LOUIS' THEN 'STL'
      ELSE 'Other'
    END AS segment_code,
    amount * probability / 100 AS weighted_amount
  FROM contract_schedule
),
contract_firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY contract ORDER BY seq) AS rn FROM schedule_coded
  ) WHERE rn = 1
),
probable AS (
  SELECT firm_id, month, segment_code, sum(weighted_amount) AS probable, count(*) AS contracts
  FROM contract_firsts WHERE weighted_amount IS NOT NULL
  GROUP BY firm_id, month, segment_code
)

-- End-of-day share balance per holder on days it moved.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool')),
mv AS (
  SELECT to_address AS holder, value AS received, 0 AS sent, block_time FROM t
  UNION ALL SELECT from_address, 0, value, block_time FROM t
),
d AS (SELECT holder, CAST(timezone('UTC', block_time) AS DATE) AS day, SUM(received) - SUM(sent) AS net FROM mv WHERE holder <> unhex(repeat('00', 20)) GROUP BY 1, 2)
SELECT holder, day, CAST(net AS DECIMAL(38,0)) AS net_change_units,
       CAST(SUM(net) OVER (PARTITION BY holder ORDER BY day) AS DECIMAL(38,0)) AS balance_units
FROM d

-- Current pool-share balance of every holder.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool')),
mv AS (
  SELECT to_address AS holder, value AS received, 0 AS sent, block_time FROM t
  UNION ALL SELECT from_address, 0, value, block_time FROM t
)
SELECT holder, CAST(SUM(received) AS DECIMAL(38,0)) AS received_units, CAST(SUM(sent) AS DECIMAL(38,0)) AS sent_units,
       CAST(SUM(received) - SUM(sent) AS DECIMAL(38,0)) AS balance_units,
       timezone('UTC', MIN(block_time)) AS first_seen, timezone('UTC', MAX(block_time)) AS last_seen
FROM mv WHERE holder <> unhex(repeat('00', 20)) GROUP BY 1

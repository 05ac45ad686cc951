-- Stable transfers into the pool per day, with the pay-down part.
WITH reg AS (SELECT name, value_bytes AS v, start_block FROM protocol_registry),
t AS (
  SELECT DISTINCT * FROM token_transfers
  WHERE contract_address = (SELECT v FROM reg WHERE name = 'stable') AND to_address = (SELECT v FROM reg WHERE name = 'pool')
),
j AS (
  SELECT t.block_time, t.value, x.data[1:4] = (SELECT v FROM reg WHERE name = 'paydown') AS is_paydown
  FROM t JOIN chain_txs x ON t.tx_hash = x.tx_hash
)
SELECT date_trunc('day', timezone('UTC', block_time)) AS time_period,
       CAST(SUM(value) AS DOUBLE) / 1e6 AS total_usdc_volume,
       CAST(COALESCE(SUM(CASE WHEN is_paydown THEN value END), 0) AS DOUBLE) / 1e6 AS paydown_usdc_volume,
       COUNT(*) AS total_transfers,
       COUNT(*) FILTER (WHERE is_paydown) AS paydown_transfers
FROM j
GROUP BY 1
ORDER BY 1 DESC

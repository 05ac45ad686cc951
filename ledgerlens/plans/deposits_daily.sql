-- Deposits counted per (payment, mint) pair, as a pairwise join does.
WITH reg AS (SELECT name, value_bytes AS v, start_block FROM protocol_registry),
tt AS (SELECT DISTINCT * FROM token_transfers),
calls AS (
  SELECT tx_hash, block_time, from_address AS caller FROM chain_txs
  WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'deposit')
),
pairs AS (
  SELECT c.block_time, p.value
  FROM calls c
  JOIN tt p ON p.tx_hash = c.tx_hash AND p.contract_address = (SELECT v FROM reg WHERE name = 'stable')
           AND p.from_address = c.caller AND p.to_address = (SELECT v FROM reg WHERE name = 'pool')
  JOIN tt m ON m.tx_hash = c.tx_hash AND m.contract_address = (SELECT v FROM reg WHERE name = 'pool')
           AND m.from_address = unhex(repeat('00', 20)) AND m.to_address = c.caller
),
daily AS (
  SELECT date_trunc('day', timezone('UTC', block_time)) AS d, SUM(value) AS v, COUNT(*) AS n FROM pairs GROUP BY 1
)
SELECT d AS time_period,
       CAST(v AS DOUBLE) / 1e6 AS total_usdc_deposited,
       CAST(SUM(v) OVER (ORDER BY d) AS DOUBLE) / 1e6 AS cumulative_usdc_deposited,
       n AS deposit_count
FROM daily
ORDER BY 1 DESC

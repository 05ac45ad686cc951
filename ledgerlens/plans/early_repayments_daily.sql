-- Early full repayments: stable in from the caller, collateral back to the caller.
WITH reg AS (SELECT name, value_bytes AS v, start_block FROM protocol_registry),
tt AS (SELECT DISTINCT * FROM token_transfers),
calls AS (
  SELECT tx_hash, block_time, from_address AS caller FROM chain_txs
  WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'early_repay')
),
per_tx AS (
  SELECT c.tx_hash, c.block_time,
         SUM(CASE WHEN t.contract_address = (SELECT v FROM reg WHERE name = 'stable') AND t.from_address = c.caller
                   AND t.to_address = (SELECT v FROM reg WHERE name = 'pool') THEN t.value ELSE 0 END) AS u,
         SUM(CASE WHEN t.contract_address = (SELECT v FROM reg WHERE name = 'collateral') AND t.from_address = (SELECT v FROM reg WHERE name = 'pool')
                   AND t.to_address = c.caller THEN t.value ELSE 0 END) AS b
  FROM calls c JOIN tt t ON t.tx_hash = c.tx_hash
  GROUP BY 1, 2
),
daily AS (SELECT date_trunc('day', timezone('UTC', block_time)) AS d, SUM(u) AS u, SUM(b) AS b FROM per_tx GROUP BY 1)
SELECT d AS time_period,
       CAST(u AS DOUBLE) / 1e6 AS daily_usdc_repaid,
       CAST(b AS DOUBLE) / 1e8 AS daily_cbbtc_redeemed,
       CAST(SUM(u) OVER (ORDER BY d) AS DOUBLE) / 1e6 AS cumulative_usdc_repaid,
       CAST(SUM(b) OVER (ORDER BY d) AS DOUBLE) / 1e8 AS cumulative_cbbtc_redeemed
FROM daily
ORDER BY 1 DESC

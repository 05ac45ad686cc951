-- Daily deposits counted once per qualifying call.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
tt AS (SELECT DISTINCT * FROM token_transfers),
calls AS (SELECT tx_hash, block_time, from_address AS caller FROM chain_txs
          WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'deposit')),
q AS (
  SELECT c.tx_hash, c.block_time, c.caller, SUM(p.value) AS v
  FROM calls c JOIN tt p ON p.tx_hash = c.tx_hash AND p.contract_address = (SELECT v FROM reg WHERE name = 'stable')
       AND p.from_address = c.caller AND p.to_address = (SELECT v FROM reg WHERE name = 'pool')
  WHERE EXISTS (SELECT 1 FROM tt m WHERE m.tx_hash = c.tx_hash AND m.contract_address = (SELECT v FROM reg WHERE name = 'pool')
                AND m.from_address = unhex(repeat('00', 20)) AND m.to_address = c.caller)
  GROUP BY 1, 2, 3
),
d AS (SELECT date_trunc('day', timezone('UTC', block_time)) AS d, SUM(v) AS v, COUNT(*) AS n FROM q GROUP BY 1)
SELECT d AS time_period, CAST(v AS DOUBLE) / 1e6 AS total_usdc_deposited,
       CAST(SUM(v) OVER (ORDER BY d) AS DOUBLE) / 1e6 AS cumulative_usdc_deposited, n AS deposit_count
FROM d ORDER BY 1 DESC

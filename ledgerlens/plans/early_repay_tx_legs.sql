-- Per early repayment call with any transfer: stable in and collateral back.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
calls AS (SELECT tx_hash, block_time, from_address AS caller FROM chain_txs
          WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'early_repay'))
SELECT c.tx_hash, timezone('UTC', c.block_time) AS block_time, c.caller,
       CAST(SUM(CASE WHEN t.contract_address = (SELECT v FROM reg WHERE name = 'stable') AND t.from_address = c.caller AND t.to_address = (SELECT v FROM reg WHERE name = 'pool') THEN t.value ELSE 0 END) AS DOUBLE) / 1e6 AS usdc_amount,
       CAST(SUM(CASE WHEN t.contract_address = (SELECT v FROM reg WHERE name = 'collateral') AND t.from_address = (SELECT v FROM reg WHERE name = 'pool') AND t.to_address = c.caller THEN t.value ELSE 0 END) AS DOUBLE) / 1e8 AS cbbtc_amount
FROM calls c JOIN (SELECT DISTINCT * FROM token_transfers) t ON t.tx_hash = c.tx_hash
GROUP BY 1, 2, 3

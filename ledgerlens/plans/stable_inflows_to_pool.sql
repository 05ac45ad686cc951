-- Each stable transfer into the pool with its transaction's target and selector.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry)
SELECT t.tx_hash, t.log_index, timezone('UTC', t.block_time) AS block_time, t.from_address AS sender,
       CAST(t.value AS DOUBLE) / 1e6 AS amount_usdc, x.to_address AS tx_target,
       CASE WHEN octet_length(x.data) >= 4 THEN x.data[1:4] END AS selector,
       x.data[1:4] = (SELECT v FROM reg WHERE name = 'paydown') AS is_paydown
FROM (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'stable') AND to_address = (SELECT v FROM reg WHERE name = 'pool')) t
JOIN chain_txs x ON t.tx_hash = x.tx_hash

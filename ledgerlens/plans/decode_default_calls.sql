-- Default calls on the pool with the loan id from the first argument.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry)
SELECT tx_hash, timezone('UTC', block_time) AS block_time, from_address AS caller, success,
       CASE WHEN octet_length(data) >= 36 THEN CASE WHEN octet_length(data[5:36]) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data[5:36]), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END END AS loan_id
FROM chain_txs
WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'default')

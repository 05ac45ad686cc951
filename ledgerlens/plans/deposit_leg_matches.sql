-- Per deposit call: payment and mint legs matched to the caller.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
tt AS (SELECT DISTINCT * FROM token_transfers),
calls AS (SELECT tx_hash, block_time, from_address AS caller FROM chain_txs
          WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'deposit')),
p AS (SELECT c.tx_hash, COUNT(*) AS n, SUM(t.value) AS v FROM calls c JOIN tt t ON t.tx_hash = c.tx_hash
      AND t.contract_address = (SELECT v FROM reg WHERE name = 'stable') AND t.from_address = c.caller AND t.to_address = (SELECT v FROM reg WHERE name = 'pool') GROUP BY 1),
m AS (SELECT c.tx_hash, COUNT(*) AS n, SUM(t.value) AS v FROM calls c JOIN tt t ON t.tx_hash = c.tx_hash
      AND t.contract_address = (SELECT v FROM reg WHERE name = 'pool') AND t.from_address = unhex(repeat('00', 20)) AND t.to_address = c.caller GROUP BY 1)
SELECT c.tx_hash, timezone('UTC', c.block_time) AS block_time, c.caller,
       COALESCE(p.n, 0) AS payments, COALESCE(m.n, 0) AS mints, COALESCE(p.n, 0) * COALESCE(m.n, 0) AS pairs,
       CAST(COALESCE(p.v, 0) AS DOUBLE) / 1e6 AS paid_usdc,
       CAST(COALESCE(p.v, 0) * COALESCE(m.n, 0) AS DOUBLE) / 1e6 AS paired_usdc,
       CAST(COALESCE(m.v, 0) AS DOUBLE) / 1e6 AS minted_shares
FROM calls c LEFT JOIN p ON p.tx_hash = c.tx_hash LEFT JOIN m ON m.tx_hash = c.tx_hash

-- Monthly protocol summary.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'stable') AND to_address = (SELECT v FROM reg WHERE name = 'pool')),
pd AS (SELECT t.* FROM t JOIN chain_txs x ON x.tx_hash = t.tx_hash WHERE x.data[1:4] = (SELECT v FROM reg WHERE name = 'paydown')),
er AS (SELECT t.* FROM t JOIN chain_txs x ON x.tx_hash = t.tx_hash AND x.from_address = t.from_address
       WHERE x.to_address = (SELECT v FROM reg WHERE name = 'pool') AND x.data[1:4] = (SELECT v FROM reg WHERE name = 'early_repay')),
tt AS (SELECT DISTINCT * FROM token_transfers),
calls AS (SELECT tx_hash, block_time, from_address AS caller FROM chain_txs
          WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'deposit')),
dep AS (
  SELECT c.block_time, p.value FROM calls c JOIN tt p ON p.tx_hash = c.tx_hash AND p.contract_address = (SELECT v FROM reg WHERE name = 'stable')
       AND p.from_address = c.caller AND p.to_address = (SELECT v FROM reg WHERE name = 'pool')
  WHERE EXISTS (SELECT 1 FROM tt m WHERE m.tx_hash = c.tx_hash AND m.contract_address = (SELECT v FROM reg WHERE name = 'pool')
                AND m.from_address = unhex(repeat('00', 20)) AND m.to_address = c.caller)
),
mints AS (SELECT DISTINCT * FROM nft_transfers
          WHERE contract_address IN ((SELECT v FROM reg WHERE name = 'loan_nft_a'), (SELECT v FROM reg WHERE name = 'loan_nft_b')) AND from_address = unhex(repeat('00', 20))),
q AS (SELECT DISTINCT * FROM event_logs
      WHERE contract_address = (SELECT v FROM reg WHERE name = 'redeemer') AND topic0 IN ((SELECT v FROM reg WHERE name = 'inflow'), (SELECT v FROM reg WHERE name = 'withdrawal'))
        AND block_number >= (SELECT start_block FROM reg WHERE name = 'redeemer')),
parts AS (
  SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, value AS dep, 0 AS pdn, 0 AS early, 0 AS nl, 0 AS df, 0 AS qi, 0 AS qo FROM dep
  UNION ALL SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), 0, value, 0, 0, 0, 0, 0 FROM pd
  UNION ALL SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), 0, 0, value, 0, 0, 0, 0 FROM er
  UNION ALL SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), 0, 0, 0, 1, 0, 0, 0 FROM mints
  UNION ALL SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), 0, 0, 0, 0, 1, 0, 0 FROM chain_txs
            WHERE success AND to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'default')
  UNION ALL SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), 0, 0, 0, 0, 0,
            CASE WHEN topic0 = (SELECT v FROM reg WHERE name = 'inflow') THEN COALESCE(CASE WHEN octet_length(topic2) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(topic2), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END, 0) ELSE 0 END,
            CASE WHEN topic0 = (SELECT v FROM reg WHERE name = 'withdrawal') THEN COALESCE(CASE WHEN octet_length(topic2) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(topic2), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END, 0) ELSE 0 END FROM q
)
SELECT month, CAST(SUM(dep) AS DOUBLE) / 1e6 AS deposits_usdc, CAST(SUM(pdn) AS DOUBLE) / 1e6 AS paydown_usdc,
       CAST(SUM(early) AS DOUBLE) / 1e6 AS early_repaid_usdc, CAST(SUM(nl) AS BIGINT) AS new_loans,
       CAST(SUM(df) AS BIGINT) AS defaults, CAST(SUM(qi) AS DOUBLE) / 1e6 AS queue_in, CAST(SUM(qo) AS DOUBLE) / 1e6 AS queue_out
FROM parts GROUP BY 1 ORDER BY 1 DESC

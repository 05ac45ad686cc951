-- Open loans that owe more than their collateral is worth, at each collateral price.
WITH reg AS (SELECT name, value_bytes AS v FROM protocol_registry),
mints AS (SELECT DISTINCT tx_hash, token_id AS id FROM nft_transfers
          WHERE contract_address IN (SELECT v FROM reg WHERE name IN ('loan_nft_a', 'loan_nft_b')) AND from_address = unhex(repeat('00', 20))),
ended AS (SELECT DISTINCT TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(data[5:36]), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) AS id FROM chain_txs
          WHERE success AND to_address = (SELECT v FROM reg WHERE name = 'pool') AND octet_length(data) >= 36
            AND data[1:4] IN (SELECT v FROM reg WHERE name IN ('early_repay', 'default'))),
pay AS (SELECT TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(topic1), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) AS id,
               SUM(TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(data), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0))) AS paid
        FROM (SELECT DISTINCT tx_hash, log_index, topic1, data FROM event_logs
              WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'payment')) GROUP BY 1),
kept AS (SELECT id, SUM(CASE WHEN to_address = pool.v THEN value ELSE 0 END - CASE WHEN from_address = pool.v THEN value ELSE 0 END) AS units
         FROM mints JOIN (SELECT DISTINCT tx_hash, log_index, from_address, to_address, value FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'collateral')) USING (tx_hash),
              (SELECT v FROM reg WHERE name = 'pool') pool GROUP BY 1),
loans AS (SELECT GREATEST(CAST(principal AS DOUBLE) / 1e6 * (1 - CAST(COALESCE(paid, 0) AS DOUBLE) / CAST(num_payments * instalment AS DOUBLE)), 0) AS debt,
                 GREATEST(CAST(COALESCE(units, 0) AS DOUBLE) / 1e8, 0) AS collateral
          FROM (SELECT DISTINCT id FROM mints) m JOIN loan_terms t ON t.loan_id = m.id LEFT JOIN pay ON pay.id = m.id LEFT JOIN kept ON kept.id = m.id
          WHERE m.id NOT IN (SELECT id FROM ended WHERE id IS NOT NULL)),
prices AS (SELECT UNNEST(generate_series(1000, 100000, 1000)) AS price_usdc)
SELECT price_usdc, COUNT(debt) AS uncovered_loans, COALESCE(SUM(debt), 0)::DOUBLE AS owed_usdc, COALESCE(SUM(debt - collateral * price_usdc), 0)::DOUBLE AS shortfall_usdc
FROM prices LEFT JOIN loans ON debt > collateral * price_usdc GROUP BY 1

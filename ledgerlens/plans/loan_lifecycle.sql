-- One row per loan id: opening, collateral, payments and outcome.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
mints AS (SELECT DISTINCT * FROM nft_transfers
          WHERE contract_address IN ((SELECT v FROM reg WHERE name = 'loan_nft_a'), (SELECT v FROM reg WHERE name = 'loan_nft_b')) AND from_address = unhex(repeat('00', 20))),
coll AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'collateral')),
ids AS (SELECT token_id AS nft_id, MIN(block_time) AS opened_at FROM mints GROUP BY 1),
cv AS (SELECT m.token_id AS nft_id, SUM(c.value) AS u FROM (SELECT DISTINCT token_id, tx_hash FROM mints) m JOIN coll c ON c.tx_hash = m.tx_hash GROUP BY 1),
er AS (SELECT CASE WHEN octet_length(data[5:36]) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data[5:36]), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS nft_id, MIN(block_time) AS t FROM chain_txs
       WHERE success AND to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'early_repay') AND octet_length(data) >= 36 GROUP BY 1),
df AS (SELECT CASE WHEN octet_length(data[5:36]) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data[5:36]), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS nft_id, MIN(block_time) AS t FROM chain_txs
       WHERE success AND to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'default') AND octet_length(data) >= 36 GROUP BY 1),
pay AS (SELECT CASE WHEN octet_length(topic1) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(topic1), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS nft_id, SUM(CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END) AS p, COUNT(*) AS n
        FROM (SELECT DISTINCT * FROM event_logs WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'payment'))
        GROUP BY 1)
SELECT ids.nft_id, timezone('UTC', ids.opened_at) AS opened_at, CAST(COALESCE(cv.u, 0) AS DOUBLE) / 1e8 AS collateral_btc,
       CAST(COALESCE(pay.p, 0) AS DOUBLE) / 1e6 AS paid_usdc, COALESCE(pay.n, 0) AS payments,
       timezone('UTC', er.t) AS early_repaid_at, timezone('UTC', df.t) AS defaulted_at,
       CASE WHEN df.t IS NOT NULL AND (er.t IS NULL OR df.t < er.t) THEN 'defaulted'
            WHEN er.t IS NOT NULL THEN 'repaid' ELSE 'open' END AS status
FROM ids LEFT JOIN cv ON cv.nft_id = ids.nft_id LEFT JOIN pay ON pay.nft_id = ids.nft_id
LEFT JOIN er ON er.nft_id = ids.nft_id LEFT JOIN df ON df.nft_id = ids.nft_id

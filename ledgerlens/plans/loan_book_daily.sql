-- Loans opened, closed and open per day, with open collateral.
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
book AS (
  SELECT ids.nft_id, CAST(timezone('UTC', ids.opened_at) AS DATE) AS od, CAST(timezone('UTC', LEAST(er.t, df.t)) AS DATE) AS cd, COALESCE(cv.u, 0) AS u
  FROM ids LEFT JOIN cv ON cv.nft_id = ids.nft_id LEFT JOIN er ON er.nft_id = ids.nft_id
  LEFT JOIN df ON df.nft_id = ids.nft_id
),
b AS (SELECT MIN(od) AS lo, GREATEST(MAX(od), MAX(cd)) AS hi FROM book),
cal AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day,
       (SELECT COUNT(*) FROM book WHERE od = cal.day) AS opened,
       (SELECT COUNT(*) FROM book WHERE cd = cal.day) AS closed,
       (SELECT COUNT(*) FROM book WHERE od <= cal.day AND (cd IS NULL OR cd > cal.day)) AS open_loans,
       (SELECT CAST(COALESCE(SUM(u), 0) AS DOUBLE) FROM book WHERE od <= cal.day AND (cd IS NULL OR cd > cal.day)) / 1e8 AS open_collateral_btc
FROM cal ORDER BY day DESC

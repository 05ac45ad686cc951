-- Collateral moved in the mint transactions of each loan id.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
mints AS (SELECT DISTINCT * FROM nft_transfers
          WHERE contract_address IN ((SELECT v FROM reg WHERE name = 'loan_nft_a'), (SELECT v FROM reg WHERE name = 'loan_nft_b')) AND from_address = unhex(repeat('00', 20))),
coll AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'collateral')),
per_mint AS (SELECT m.tx_hash, m.log_index, m.token_id, SUM(c.value) AS v
             FROM mints m JOIN coll c ON c.tx_hash = m.tx_hash GROUP BY 1, 2, 3)
SELECT pm.token_id AS nft_id, (SELECT COUNT(*) FROM mints m2 WHERE m2.token_id = pm.token_id) AS mints,
       CAST(SUM(pm.v) AS DOUBLE) / 1e8 AS collateral_btc
FROM per_mint pm GROUP BY 1

-- One row per loan id with a successful default call.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
mints AS (SELECT DISTINCT * FROM nft_transfers
          WHERE contract_address IN ((SELECT v FROM reg WHERE name = 'loan_nft_a'), (SELECT v FROM reg WHERE name = 'loan_nft_b')) AND from_address = unhex(repeat('00', 20))),
coll AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'collateral')),
calls AS (SELECT CASE WHEN octet_length(data[5:36]) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data[5:36]), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS nft_id, block_time, tx_hash, success FROM chain_txs
          WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'default') AND octet_length(data) >= 36),
first AS (SELECT DISTINCT ON (nft_id) nft_id, block_time, tx_hash FROM calls WHERE success
          ORDER BY nft_id, block_time, tx_hash),
cnt AS (SELECT nft_id, COUNT(*) AS n FROM calls GROUP BY 1),
net AS (SELECT m.token_id AS nft_id,
               SUM(CASE WHEN c.to_address = (SELECT v FROM reg WHERE name = 'pool') THEN c.value ELSE 0 END)
             - SUM(CASE WHEN c.from_address = (SELECT v FROM reg WHERE name = 'pool') THEN c.value ELSE 0 END) AS v
        FROM (SELECT DISTINCT token_id, tx_hash FROM mints) m JOIN coll c ON c.tx_hash = m.tx_hash GROUP BY 1)
SELECT f.nft_id, timezone('UTC', f.block_time) AS first_default_at, f.tx_hash AS first_default_tx, cnt.n AS default_calls,
       CAST(COALESCE(net.v, 0) AS DOUBLE) / 1e8 AS net_collateral_btc
FROM first f JOIN cnt ON cnt.nft_id = f.nft_id LEFT JOIN net ON net.nft_id = f.nft_id

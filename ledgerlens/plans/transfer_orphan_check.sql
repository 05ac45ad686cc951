-- Transfers whose transaction is missing, reverted or in another block.
SELECT * FROM (
  SELECT 'token_transfers' AS table_name, t.tx_hash, t.log_index,
         CASE WHEN x.tx_hash IS NULL THEN 'no_transaction'
              WHEN NOT x.success THEN 'reverted'
              WHEN t.block_number <> x.block_number OR t.block_time <> x.block_time THEN 'block_mismatch' END AS problem
  FROM (SELECT DISTINCT tx_hash, log_index, block_number, block_time FROM token_transfers) t
  LEFT JOIN chain_txs x ON t.tx_hash = x.tx_hash UNION ALL 
  SELECT 'nft_transfers' AS table_name, t.tx_hash, t.log_index,
         CASE WHEN x.tx_hash IS NULL THEN 'no_transaction'
              WHEN NOT x.success THEN 'reverted'
              WHEN t.block_number <> x.block_number OR t.block_time <> x.block_time THEN 'block_mismatch' END AS problem
  FROM (SELECT DISTINCT tx_hash, log_index, block_number, block_time FROM nft_transfers) t
  LEFT JOIN chain_txs x ON t.tx_hash = x.tx_hash) WHERE problem IS NOT NULL

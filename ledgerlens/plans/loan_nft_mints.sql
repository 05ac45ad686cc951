-- Every mint of a loan NFT.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry)
SELECT tx_hash, log_index, timezone('UTC', block_time) AS block_time,
       CASE WHEN contract_address = (SELECT v FROM reg WHERE name = 'loan_nft_a') THEN 'loan_nft_a' ELSE 'loan_nft_b' END AS collection,
       token_id AS nft_id, to_address AS holder
FROM (SELECT DISTINCT * FROM nft_transfers
      WHERE contract_address IN ((SELECT v FROM reg WHERE name = 'loan_nft_a'), (SELECT v FROM reg WHERE name = 'loan_nft_b')) AND from_address = unhex(repeat('00', 20)))

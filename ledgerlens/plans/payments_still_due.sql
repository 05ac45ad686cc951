-- What open loans still owe by their agreed terms.
WITH reg AS (SELECT name, value_bytes AS v FROM protocol_registry),
ids AS (SELECT DISTINCT token_id AS id FROM nft_transfers
        WHERE contract_address IN (SELECT v FROM reg WHERE name IN ('loan_nft_a', 'loan_nft_b')) AND from_address = unhex(repeat('00', 20))),
ended AS (SELECT DISTINCT CASE WHEN octet_length(data[5:36]) BETWEEN 1 AND 32 THEN TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(data[5:36]), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) END AS id FROM chain_txs
          WHERE success AND to_address = (SELECT v FROM reg WHERE name = 'pool') AND octet_length(data) >= 36
            AND (data[1:4] = (SELECT v FROM reg WHERE name = 'early_repay') OR data[1:4] = (SELECT v FROM reg WHERE name = 'default'))),
pay AS (SELECT CASE WHEN octet_length(topic1) BETWEEN 1 AND 32 THEN TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(topic1), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) END AS id, SUM(CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(data), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) END) AS paid
        FROM (SELECT DISTINCT tx_hash, log_index, topic1, data FROM event_logs
              WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'payment'))
        GROUP BY 1)
SELECT COUNT(*) AS open_loans, COUNT(*) - COUNT(t.loan_id) AS loans_without_terms,
       COALESCE(CAST(SUM(GREATEST(t.num_payments * t.instalment - COALESCE(pay.paid, 0), 0)) AS DOUBLE), 0) / 1e6 AS still_due_usdc
FROM ids LEFT JOIN loan_terms t ON t.loan_id = ids.id LEFT JOIN pay ON pay.id = ids.id
WHERE ids.id NOT IN (SELECT id FROM ended WHERE id IS NOT NULL)

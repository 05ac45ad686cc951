-- What each open loan should have paid by now, and since when it is behind.
WITH reg AS (SELECT name, value_bytes AS v FROM protocol_registry),
ids AS (SELECT token_id AS id, MIN(timezone('UTC', block_time)) AS opened FROM nft_transfers
        WHERE contract_address IN (SELECT v FROM reg WHERE name IN ('loan_nft_a', 'loan_nft_b')) AND from_address = unhex(repeat('00', 20)) GROUP BY 1),
calls AS (SELECT TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(data[5:36]), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) AS id, timezone('UTC', block_time) AS t,
                 data[1:4] = (SELECT v FROM reg WHERE name = 'default') AS defaulted
          FROM chain_txs WHERE success AND to_address = (SELECT v FROM reg WHERE name = 'pool') AND octet_length(data) >= 36
            AND data[1:4] IN (SELECT v FROM reg WHERE name IN ('early_repay', 'default'))),
pay AS (SELECT TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(topic1), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) AS id, t, TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(data), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) AS amount
        FROM (SELECT DISTINCT tx_hash, log_index, topic1, data, timezone('UTC', block_time) AS t FROM event_logs
              WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'payment'))),
paid AS (SELECT id, SUM(amount) AS paid FROM pay GROUP BY 1),
owing AS (SELECT ids.id, opened, COALESCE(paid, 0) AS paid, num_payments, instalment, interval_days
          FROM ids LEFT JOIN paid ON paid.id = ids.id LEFT JOIN loan_terms ON loan_id = ids.id
          WHERE ids.id NOT IN (SELECT id FROM calls WHERE id IS NOT NULL)),
due AS (SELECT id, k, opened + to_hours(24 * k * interval_days) AS due_at,
               LEAST(GREATEST(k * instalment - paid, 0), instalment) AS uncovered, instalment
        FROM (SELECT *, UNNEST(range(1, num_payments + 1)) AS k FROM owing)),
late AS (SELECT id, SUM(instalment) AS due, MIN(CASE WHEN uncovered > 0 THEN due_at END) AS since
         FROM due WHERE due_at <= (SELECT MAX(timezone('UTC', block_time)) FROM chain_txs) GROUP BY 1)
SELECT owing.id AS nft_id, opened AS opened_at,
       CASE WHEN instalment IS NOT NULL THEN CAST(COALESCE(due, 0) AS DOUBLE) / 1e6 END AS due_usdc,
       CAST(paid AS DOUBLE) / 1e6 AS paid_usdc,
       CASE WHEN instalment IS NOT NULL THEN CAST(GREATEST(COALESCE(due, 0) - paid, 0) AS DOUBLE) / 1e6 END AS overdue_usdc,
       since AS overdue_since
FROM owing LEFT JOIN late ON late.id = owing.id

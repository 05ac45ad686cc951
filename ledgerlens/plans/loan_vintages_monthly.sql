-- Loans by month of opening: how many had ended, and how, after each month.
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
ended AS (SELECT id, MIN(t) AS t, arg_min(defaulted, (t, defaulted)) AS defaulted FROM calls GROUP BY 1),
ages AS (SELECT id, CAST(date_trunc('month', opened) AS DATE) AS vintage,
                UNNEST(generate_series(date_trunc('month', opened), (SELECT MAX(timezone('UTC', block_time)) FROM chain_txs), INTERVAL 1 MONTH)) AS month
         FROM ids),
paid AS (SELECT id, date_trunc('month', t) AS month, SUM(amount) AS paid FROM pay GROUP BY 1, 2),
so_far AS (SELECT ages.id, ages.month, SUM(paid) AS paid FROM ages JOIN paid ON paid.id = ages.id AND paid.month <= ages.month GROUP BY 1, 2)
SELECT vintage, CAST(date_diff('month', vintage, CAST(month AS DATE)) AS INTEGER) AS age_months, COUNT(*) AS loans,
       COUNT(*) FILTER (ended.t < month + INTERVAL 1 MONTH AND defaulted) AS defaulted,
       COUNT(*) FILTER (ended.t < month + INTERVAL 1 MONTH AND NOT defaulted) AS repaid_early,
       CAST(COALESCE(SUM(paid), 0) AS DOUBLE) / 1e6 AS paid_usdc
FROM ages LEFT JOIN ended USING (id) LEFT JOIN so_far USING (id, month) GROUP BY 1, 2

-- Cash and loans of the pool against share holders' claims at each month's end.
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
t AS (SELECT DISTINCT tx_hash, log_index, timezone('UTC', block_time) AS t, contract_address AS token, from_address AS src, to_address AS dst, value
      FROM token_transfers),
pool AS (SELECT v FROM reg WHERE name = 'pool'),
cash AS (SELECT * FROM t WHERE token = (SELECT v FROM reg WHERE name = 'stable') AND (src = (FROM pool) OR dst = (FROM pool))),
supply AS (SELECT * FROM t WHERE token = (FROM pool) AND (src = unhex(repeat('00', 20)) OR dst = unhex(repeat('00', 20)))),
priced AS (SELECT m.t, m.money, s.shares FROM (SELECT tx_hash, MIN(t) AS t, SUM(value) AS money FROM cash GROUP BY 1) m
           JOIN (SELECT tx_hash, SUM(value) AS shares FROM supply GROUP BY 1) s USING (tx_hash)),
months AS (SELECT UNNEST(generate_series(date_trunc('month', MIN(t)), MAX(t), INTERVAL 1 MONTH)) AS month FROM supply WHERE src = unhex(repeat('00', 20))),
ends AS (SELECT month, month + INTERVAL 1 MONTH AS till FROM months),
held AS (SELECT month, SUM(CASE WHEN dst = (FROM pool) THEN value ELSE 0 END - CASE WHEN src = (FROM pool) THEN value ELSE 0 END) AS cash
         FROM ends JOIN cash ON cash.t < till GROUP BY 1),
issued AS (SELECT month, SUM(CASE WHEN src = unhex(repeat('00', 20)) THEN value ELSE 0 END - CASE WHEN dst = unhex(repeat('00', 20)) THEN value ELSE 0 END) AS shares
           FROM ends JOIN supply ON supply.t < till GROUP BY 1),
paid AS (SELECT month, id, SUM(amount) AS paid FROM ends JOIN pay ON pay.t < till GROUP BY 1, 2),
lent AS (SELECT ends.month, SUM(CAST(principal AS DOUBLE) * GREATEST(1 - CAST(COALESCE(paid, 0) AS DOUBLE) / CAST(num_payments * instalment AS DOUBLE), 0)) AS loans
         FROM ends JOIN ids ON opened < till JOIN loan_terms ON loan_id = ids.id LEFT JOIN paid ON paid.id = ids.id AND paid.month = ends.month
         WHERE NOT EXISTS (SELECT 1 FROM calls WHERE calls.id = ids.id AND calls.t < till) GROUP BY 1),
measured AS (SELECT date_trunc('month', t) AS month, CAST(SUM(money) AS DOUBLE) / CAST(NULLIF(SUM(shares), 0) AS DOUBLE) AS price FROM priced GROUP BY 1),
sheet AS (SELECT ends.month, CAST(COALESCE(cash, 0) AS DOUBLE) / 1e6 AS cash_usdc, COALESCE(loans, 0) / 1e6 AS loans_usdc, CAST(shares AS DOUBLE) / 1e6 AS shares, price AS share_price
          FROM ends LEFT JOIN held USING (month) LEFT JOIN issued USING (month) LEFT JOIN lent USING (month)
          ASOF LEFT JOIN measured ON ends.month >= measured.month)
SELECT CAST(month AS DATE) AS month, cash_usdc, loans_usdc, shares, share_price, shares * share_price AS claims_usdc, cash_usdc + loans_usdc - shares * share_price AS surplus_usdc
FROM sheet

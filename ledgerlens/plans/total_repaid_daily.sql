-- Daily pay-downs plus early repayments, with a running total.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'stable') AND to_address = (SELECT v FROM reg WHERE name = 'pool')),
pd AS (SELECT t.* FROM t JOIN chain_txs x ON x.tx_hash = t.tx_hash WHERE x.data[1:4] = (SELECT v FROM reg WHERE name = 'paydown')),
er AS (SELECT t.* FROM t JOIN chain_txs x ON x.tx_hash = t.tx_hash AND x.from_address = t.from_address
       WHERE x.to_address = (SELECT v FROM reg WHERE name = 'pool') AND x.data[1:4] = (SELECT v FROM reg WHERE name = 'early_repay')),
a AS (SELECT date_trunc('day', timezone('UTC', block_time)) AS d, SUM(value) AS p FROM pd GROUP BY 1),
b AS (SELECT date_trunc('day', timezone('UTC', block_time)) AS d, SUM(value) AS e FROM er GROUP BY 1),
j AS (SELECT COALESCE(a.d, b.d) AS day, COALESCE(a.p, 0) AS p, COALESCE(b.e, 0) AS e FROM a FULL JOIN b ON a.d = b.d)
SELECT day, CAST(p AS DOUBLE) / 1e6 AS paydown_usdc, CAST(e AS DOUBLE) / 1e6 AS early_repaid_usdc,
       CAST(p + e AS DOUBLE) / 1e6 AS total_repaid_usdc,
       CAST(SUM(p + e) OVER (ORDER BY day) AS DOUBLE) / 1e6 AS cumulative_repaid_usdc
FROM j ORDER BY day DESC

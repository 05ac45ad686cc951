-- Calls straight to the pool versus through the router, per day and method.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
sel AS (SELECT name, v FROM reg WHERE name IN ('deposit', 'paydown', 'early_repay', 'open_loan')),
c AS (SELECT CAST(timezone('UTC', x.block_time) AS DATE) AS day, s.name AS method, x.to_address = (SELECT v FROM reg WHERE name = 'pool') AS direct
      FROM chain_txs x JOIN sel s ON x.data[1:4] = s.v
      WHERE x.to_address IN ((SELECT v FROM reg WHERE name = 'pool'), (SELECT v FROM reg WHERE name = 'router')))
SELECT day, method, COUNT(*) FILTER (WHERE direct) AS direct_calls, COUNT(*) FILTER (WHERE NOT direct) AS routed_calls,
       COUNT(*) FILTER (WHERE NOT direct) / COUNT(*) AS routed_share
FROM c GROUP BY 1, 2

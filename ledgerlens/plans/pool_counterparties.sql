-- Every address that exchanged stablecoin with the pool.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'stable')
        AND ((from_address = (SELECT v FROM reg WHERE name = 'pool')) <> (to_address = (SELECT v FROM reg WHERE name = 'pool')))),
c AS (SELECT CASE WHEN to_address = (SELECT v FROM reg WHERE name = 'pool') THEN from_address ELSE to_address END AS counterparty,
             CASE WHEN to_address = (SELECT v FROM reg WHERE name = 'pool') THEN value ELSE 0 END AS tp,
             CASE WHEN to_address = (SELECT v FROM reg WHERE name = 'pool') THEN 0 ELSE value END AS fp, block_time FROM t)
SELECT counterparty, CAST(SUM(tp) AS DOUBLE) / 1e6 AS to_pool_usdc, CAST(SUM(fp) AS DOUBLE) / 1e6 AS from_pool_usdc,
       COUNT(*) AS transfers, timezone('UTC', MIN(block_time)) AS first_seen, timezone('UTC', MAX(block_time)) AS last_seen
FROM c GROUP BY 1

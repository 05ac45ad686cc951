-- Daily btc flows of the pool and its running balance.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT v FROM reg WHERE name = 'collateral')
        AND (from_address = (SELECT v FROM reg WHERE name = 'pool') OR to_address = (SELECT v FROM reg WHERE name = 'pool'))),
d AS (SELECT CAST(timezone('UTC', block_time) AS DATE) AS day,
             SUM(CASE WHEN to_address = (SELECT v FROM reg WHERE name = 'pool') THEN value ELSE 0 END) AS i,
             SUM(CASE WHEN from_address = (SELECT v FROM reg WHERE name = 'pool') THEN value ELSE 0 END) AS o, COUNT(*) AS n
      FROM t GROUP BY 1)
SELECT day, CAST(i AS DOUBLE) / 1e8 AS inflow_btc, CAST(o AS DOUBLE) / 1e8 AS outflow_btc,
       CAST(i - o AS DOUBLE) / 1e8 AS net_btc,
       CAST(SUM(i - o) OVER (ORDER BY day) AS DOUBLE) / 1e8 AS balance_btc, n AS transfers
FROM d ORDER BY day DESC

-- Calls per day, protocol contract and method.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
sel AS (SELECT name, v FROM reg WHERE kind = 'selector'),
tgt AS (SELECT name, v FROM reg WHERE name IN ('pool', 'redeemer', 'router')),
c AS (
  SELECT CAST(timezone('UTC', x.block_time) AS DATE) AS day, t.name AS target,
         CASE WHEN octet_length(x.data) = 0 THEN 'none' ELSE COALESCE(s.name, 'unknown') END AS method,
         x.success, x.from_address
  FROM chain_txs x JOIN tgt t ON x.to_address = t.v LEFT JOIN sel s ON x.data[1:4] = s.v
)
SELECT day, target, method, COUNT(*) AS calls, COUNT(*) FILTER (WHERE success) AS succeeded,
       COUNT(*) FILTER (WHERE NOT success) AS failed, COUNT(DISTINCT from_address) AS callers
FROM c GROUP BY 1, 2, 3

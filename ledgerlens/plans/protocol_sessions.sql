-- Each caller's calls, cut where more than 30 minutes pass without one.
WITH reg AS (SELECT name, kind, value_bytes AS v FROM protocol_registry),
calls AS (SELECT from_address AS caller, block_time, tx_hash, success,
                 CASE WHEN octet_length(data) = 0 THEN 'none' ELSE COALESCE(reg.name, 'unknown') END AS method
          FROM chain_txs LEFT JOIN reg ON reg.kind = 'selector' AND data[1:4] = reg.v
          WHERE to_address IN (SELECT v FROM reg WHERE name IN ('pool', 'redeemer', 'router'))),
marked AS (SELECT *, COALESCE(block_time - LAG(block_time) OVER (PARTITION BY caller ORDER BY block_time, tx_hash) > INTERVAL 30 MINUTE, TRUE) AS new FROM calls),
numbered AS (SELECT *, COUNT(*) FILTER (new) OVER (PARTITION BY caller ORDER BY block_time, tx_hash) AS session FROM marked)
SELECT caller, MIN(block_time) AS started_at, MAX(block_time) AS ended_at, COUNT(*) AS calls, COUNT(*) FILTER (NOT success) AS failed_calls,
       STRING_AGG(method, ' > ' ORDER BY block_time, tx_hash) AS methods, arg_max(NOT success, (block_time, tx_hash)) AS gave_up
FROM numbered GROUP BY caller, session

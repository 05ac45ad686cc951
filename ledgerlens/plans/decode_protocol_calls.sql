-- Calls to the pool, redeemer or router classified by registered method.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
sel AS (SELECT name, v FROM reg WHERE kind = 'selector'),
tgt AS (SELECT name, v FROM reg WHERE name IN ('pool', 'redeemer', 'router'))
SELECT x.tx_hash, timezone('UTC', x.block_time) AS block_time, x.from_address AS caller, t.name AS target,
       CASE WHEN octet_length(x.data) = 0 THEN 'none' ELSE COALESCE(s.name, 'unknown') END AS method,
       CASE WHEN octet_length(x.data) >= 36 AND x.data[5:36] < unhex('000000000000000000000000000000004b3b4ca85a86c47a098a224000000000') THEN CASE WHEN octet_length(x.data[5:36]) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(x.data[5:36]), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END END AS first_arg,
       x.success
FROM chain_txs x
JOIN tgt t ON x.to_address = t.v
LEFT JOIN sel s ON x.data[1:4] = s.v

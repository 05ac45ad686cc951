-- Pairs of wallets that share at least a third of their counterparties.
WITH own AS (SELECT value_bytes AS v FROM protocol_registry UNION ALL SELECT unhex(repeat('00', 20))),
met AS (SELECT DISTINCT a, b FROM (SELECT from_address AS a, to_address AS b FROM token_transfers UNION ALL SELECT to_address, from_address FROM token_transfers)
        WHERE a <> b AND a NOT IN (SELECT v FROM own) AND b NOT IN (SELECT v FROM own)),
sizes AS (SELECT a, COUNT(*) AS n FROM met GROUP BY 1 HAVING COUNT(*) >= 5),
common AS (SELECT x.a AS wallet_a, y.a AS wallet_b, COUNT(*) AS shared FROM met x JOIN met y ON x.b = y.b AND x.a < y.a GROUP BY 1, 2)
SELECT wallet_a, wallet_b, shared, shared / (p.n + q.n - shared) AS similarity
FROM common JOIN sizes p ON p.a = wallet_a JOIN sizes q ON q.a = wallet_b WHERE 4 * shared >= p.n + q.n

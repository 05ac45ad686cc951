-- Tokens that three wallets pass in a circle, and what can have gone all the way round.
WITH own AS (SELECT value_bytes AS v FROM protocol_registry UNION ALL SELECT unhex(repeat('00', 20))),
moves AS (SELECT contract_address AS t, from_address AS s, to_address AS d, SUM(value)::DECIMAL(38,0) AS units
          FROM (SELECT DISTINCT tx_hash, log_index, contract_address, from_address, to_address, value FROM token_transfers)
          WHERE from_address <> to_address AND from_address NOT IN (SELECT v FROM own) AND to_address NOT IN (SELECT v FROM own) GROUP BY 1, 2, 3)
SELECT x.t AS contract_address, x.s AS wallet_a, y.s AS wallet_b, z.s AS wallet_c, LEAST(x.units, y.units, z.units) AS passed_units
FROM moves x JOIN moves y ON y.t = x.t AND y.s = x.d JOIN moves z ON z.t = x.t AND z.s = y.d AND z.d = x.s WHERE x.s < y.s AND x.s < z.s

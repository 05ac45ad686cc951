-- Share price by calendar day and what it gained over 30 days, as a yearly rate.
WITH reg AS (SELECT name, value_bytes AS v FROM protocol_registry),
t AS (SELECT DISTINCT tx_hash, log_index, timezone('UTC', block_time) AS t, contract_address AS token, from_address AS src, to_address AS dst, value
      FROM token_transfers),
pool AS (SELECT v FROM reg WHERE name = 'pool'),
cash AS (SELECT * FROM t WHERE token = (SELECT v FROM reg WHERE name = 'stable') AND (src = (FROM pool) OR dst = (FROM pool))),
supply AS (SELECT * FROM t WHERE token = (FROM pool) AND (src = unhex(repeat('00', 20)) OR dst = unhex(repeat('00', 20)))),
priced AS (SELECT m.t, m.money, s.shares FROM (SELECT tx_hash, MIN(t) AS t, SUM(value) AS money FROM cash GROUP BY 1) m
           JOIN (SELECT tx_hash, SUM(value) AS shares FROM supply GROUP BY 1) s USING (tx_hash)),
measured AS (SELECT CAST(t AS DATE) AS day, CAST(SUM(money) AS DOUBLE) / CAST(NULLIF(SUM(shares), 0) AS DOUBLE) AS price FROM priced GROUP BY 1),
days AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM measured),
daily AS (SELECT days.day, measured.price FROM days ASOF JOIN (FROM measured WHERE price IS NOT NULL) measured ON days.day >= measured.day)
SELECT d.day, d.price AS share_price, (d.price / b.price - 1) * 365 / 30 * 100 AS yield_30d_percent
FROM daily d LEFT JOIN daily b ON b.day = d.day - 30

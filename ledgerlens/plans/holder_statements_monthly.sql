-- Monthly statement of every share holder.
WITH reg AS (SELECT name, value_bytes AS v FROM protocol_registry),
t AS (SELECT DISTINCT tx_hash, log_index, timezone('UTC', block_time) AS t, contract_address AS token, from_address AS src, to_address AS dst, value
      FROM token_transfers),
pool AS (SELECT v FROM reg WHERE name = 'pool'),
cash AS (SELECT * FROM t WHERE token = (SELECT v FROM reg WHERE name = 'stable') AND (src = (FROM pool) OR dst = (FROM pool))),
supply AS (SELECT * FROM t WHERE token = (FROM pool) AND (src = unhex(repeat('00', 20)) OR dst = unhex(repeat('00', 20)))),
priced AS (SELECT m.t, m.money, s.shares FROM (SELECT tx_hash, MIN(t) AS t, SUM(value) AS money FROM cash GROUP BY 1) m
           JOIN (SELECT tx_hash, SUM(value) AS shares FROM supply GROUP BY 1) s USING (tx_hash)),
measured AS (SELECT CAST(t AS DATE) AS day, CAST(SUM(money) AS DOUBLE) / CAST(NULLIF(SUM(shares), 0) AS DOUBLE) AS price FROM priced GROUP BY 1),
moves AS (SELECT CAST(t AS DATE) AS day, src, dst, value FROM t WHERE token = (FROM pool)),
days AS (SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(day)), last_day(MAX(day)), INTERVAL 1 DAY)) AS DATE) AS day FROM moves),
price AS (SELECT days.day, COALESCE(measured.price, (SELECT arg_min(price, day) FROM measured)) AS price
          FROM days ASOF LEFT JOIN measured ON days.day >= measured.day),
sides AS (SELECT dst AS holder, day, value AS i, 0 AS o FROM moves UNION ALL SELECT src, day, 0, value FROM moves),
active AS (SELECT holder, date_trunc('month', day) AS month, SUM(i) AS i, SUM(o) AS o, SUM(CAST(i - o AS DOUBLE) * price) AS moved
           FROM sides JOIN price USING (day) WHERE holder <> unhex(repeat('00', 20)) GROUP BY 1, 2),
months AS (SELECT holder, UNNEST(generate_series(MIN(month), (SELECT date_trunc('month', MAX(day)) FROM moves), INTERVAL 1 MONTH)) AS month FROM active GROUP BY 1),
book AS (SELECT holder, CAST(month AS DATE) AS month, COALESCE(i, 0) AS i, COALESCE(o, 0) AS o, COALESCE(moved, 0) AS moved,
                SUM(COALESCE(i - o, 0)) OVER (PARTITION BY holder ORDER BY month) AS closing
         FROM months LEFT JOIN active USING (holder, month)),
worth AS (SELECT book.*, CAST(closing AS DOUBLE) * price AS closing_value FROM book JOIN price ON price.day = last_day(month))
SELECT holder, month, CAST(closing - i + o AS DECIMAL(38,0)) AS opening_shares, CAST(i AS DECIMAL(38,0)) AS shares_in, CAST(o AS DECIMAL(38,0)) AS shares_out,
       CAST(closing AS DECIMAL(38,0)) AS closing_shares, closing_value / 1e6 AS closing_value_usdc,
       ROUND((closing_value - LAG(closing_value, 1, 0) OVER (PARTITION BY holder ORDER BY month) - moved) / 1e6, 2) AS earned_usdc
FROM worth

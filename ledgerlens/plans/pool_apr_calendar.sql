-- Pool APR on every calendar day between the first and last active day.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
pe AS (SELECT DISTINCT * FROM event_logs WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool')
         AND block_number >= (SELECT start_block FROM reg WHERE name = 'pool')),
pay AS (SELECT date_trunc('day', timezone('UTC', block_time)) AS d, SUM(CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END) AS p FROM pe WHERE topic0 = (SELECT v FROM reg WHERE name = 'payment') GROUP BY 1),
net AS (SELECT date_trunc('day', timezone('UTC', block_time)) AS d,
               SUM(CASE WHEN topic1 = unhex(repeat('00', 32)) THEN CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END WHEN topic2 = unhex(repeat('00', 32)) THEN -CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END ELSE 0 END) AS n
        FROM pe WHERE topic0 = (SELECT v FROM reg WHERE name = 'transfer') GROUP BY 1),
b AS (SELECT MIN(d) AS lo, MAX(d) AS hi FROM (SELECT d FROM pay UNION ALL SELECT d FROM net)),
cal AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day FROM b),
j AS (SELECT cal.day, COALESCE(pay.p, 0) AS p, COALESCE(net.n, 0) AS n
      FROM cal LEFT JOIN pay ON pay.d = cal.day LEFT JOIN net ON net.d = cal.day),
k AS (SELECT day, p, SUM(n) OVER (ORDER BY day) AS s,
             CAST(SUM(p) OVER (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS DOUBLE) * 0.10 AS b FROM j),
a AS (SELECT *, CASE WHEN s > 0 AND b > 0 THEN (b * 10000.0 * 365 / 30) / CAST(s AS DOUBLE) / 100.0 ELSE 0 END AS apr FROM k)
SELECT day, CAST(p AS DOUBLE) / 1e6 AS daily_payments_usdc, CAST(s AS DOUBLE) / 1e6 AS total_supply_tokens,
       b / 1e6 AS estimated_buffer_usdc, apr AS daily_apr_percent,
       AVG(apr) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS apr_7d_avg,
       AVG(apr) OVER (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS apr_30d_avg,
       AVG(apr) OVER (ORDER BY day ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS apr_60d_avg
FROM a ORDER BY day DESC

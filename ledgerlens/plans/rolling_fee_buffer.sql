-- Fee buffer over each payment day and the 29 payment days before it.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
d AS (SELECT date_trunc('day', timezone('UTC', block_time)) AS day, SUM(CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END) AS p
      FROM (SELECT DISTINCT * FROM event_logs WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'payment')
              AND block_number >= (SELECT start_block FROM reg WHERE name = 'pool'))
      GROUP BY 1)
SELECT day, CAST(p AS DOUBLE) / 1e6 AS payments_usdc,
       CAST(COUNT(*) OVER w AS INTEGER) AS window_days,
       CAST(SUM(p) OVER w AS DOUBLE) * 0.10 / 1e6 AS estimated_buffer_usdc
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
ORDER BY day DESC

-- Daily sum and count of pool payments and distinct paying loans.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry)
SELECT date_trunc('day', timezone('UTC', block_time)) AS day, CAST(SUM(CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END) AS DOUBLE) / 1e6 AS payments_usdc,
       COUNT(*) AS num_payments, COUNT(DISTINCT topic1) AS paying_loans
FROM (SELECT DISTINCT * FROM event_logs WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'payment')
        AND block_number >= (SELECT start_block FROM reg WHERE name = 'pool'))
GROUP BY 1 ORDER BY 1 DESC

-- Per holder: shares queued, withdrawn and still waiting.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
ev AS (SELECT DISTINCT * FROM event_logs
       WHERE contract_address = (SELECT v FROM reg WHERE name = 'redeemer') AND topic0 IN ((SELECT v FROM reg WHERE name = 'inflow'), (SELECT v FROM reg WHERE name = 'withdrawal'))
         AND block_number >= (SELECT start_block FROM reg WHERE name = 'redeemer')
         AND topic1 IS NOT NULL AND topic2 IS NOT NULL),
a AS (SELECT topic1[13:32] AS holder, topic0 = (SELECT v FROM reg WHERE name = 'inflow') AS is_in, CASE WHEN octet_length(topic2) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(topic2), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS amt, block_time FROM ev)
SELECT holder,
       CAST(COALESCE(SUM(amt) FILTER (WHERE is_in), 0) AS DOUBLE) / 1e6 AS queued,
       CAST(COALESCE(SUM(amt) FILTER (WHERE NOT is_in), 0) AS DOUBLE) / 1e6 AS withdrawn,
       CAST(COALESCE(SUM(amt) FILTER (WHERE is_in), 0) - COALESCE(SUM(amt) FILTER (WHERE NOT is_in), 0) AS DOUBLE) / 1e6 AS backlog,
       COUNT(*) FILTER (WHERE is_in) AS requests, COUNT(*) FILTER (WHERE NOT is_in) AS withdrawals,
       timezone('UTC', MAX(block_time)) AS last_event_at
FROM a GROUP BY 1

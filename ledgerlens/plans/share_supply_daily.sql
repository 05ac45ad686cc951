-- Daily net share supply change and supply after each day.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
ev AS (SELECT DISTINCT * FROM event_logs WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'transfer')
         AND block_number >= (SELECT start_block FROM reg WHERE name = 'pool')),
d AS (SELECT date_trunc('day', timezone('UTC', block_time)) AS day,
             SUM(CASE WHEN topic1 = unhex(repeat('00', 32)) THEN CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END WHEN topic2 = unhex(repeat('00', 32)) THEN -CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END ELSE 0 END) AS net,
             COUNT(*) AS n
      FROM ev GROUP BY 1)
SELECT day, CAST(net AS DOUBLE) / 1e6 AS net_change_tokens,
       CAST(SUM(net) OVER (ORDER BY day) AS DOUBLE) / 1e6 AS total_supply_tokens, n AS transfer_events
FROM d ORDER BY day DESC

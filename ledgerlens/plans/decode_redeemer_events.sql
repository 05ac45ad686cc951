-- Redemption-queue inflows and withdrawals with holder and amount from topics.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry)
SELECT tx_hash, log_index, block_number, timezone('UTC', block_time) AS block_time,
       CASE WHEN topic0 = (SELECT v FROM reg WHERE name = 'inflow') THEN 'inflow' ELSE 'withdrawal' END AS event_type,
       topic1[13:32] AS holder, CASE WHEN octet_length(topic2) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(topic2), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS amount
FROM (SELECT DISTINCT * FROM event_logs
      WHERE contract_address = (SELECT v FROM reg WHERE name = 'redeemer') AND topic0 IN ((SELECT v FROM reg WHERE name = 'inflow'), (SELECT v FROM reg WHERE name = 'withdrawal'))
        AND block_number >= (SELECT start_block FROM reg WHERE name = 'redeemer'))

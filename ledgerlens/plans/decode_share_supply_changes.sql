-- Pool share transfers with parties, amount and signed supply change.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry)
SELECT tx_hash, log_index, timezone('UTC', block_time) AS block_time,
       topic1[13:32] AS from_address, topic2[13:32] AS to_address,
       CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS amount,
       CASE WHEN topic1 = unhex(repeat('00', 32)) THEN CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END
            WHEN topic2 = unhex(repeat('00', 32)) THEN -CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END
            ELSE 0 END AS supply_change
FROM (SELECT DISTINCT * FROM event_logs
      WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'transfer')
        AND block_number >= (SELECT start_block FROM reg WHERE name = 'pool'))

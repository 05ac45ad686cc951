-- NFT transfers rebuilt from raw transfer events with the id in topic3.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry)
SELECT tx_hash, log_index, block_number, timezone('UTC', block_time) AS block_time, contract_address,
       topic1[13:32] AS from_address, topic2[13:32] AS to_address, CASE WHEN octet_length(topic3) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(topic3), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS token_id
FROM (SELECT DISTINCT * FROM event_logs
      WHERE topic0 = (SELECT v FROM reg WHERE name = 'transfer') AND topic1 IS NOT NULL AND topic2 IS NOT NULL AND topic3 IS NOT NULL
        AND octet_length(data) = 0 AND octet_length(topic3) = 32 AND topic3 < unhex('000000000000000000000000000000004b3b4ca85a86c47a098a224000000000'))

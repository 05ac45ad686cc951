-- Decoded transfers against transfers rebuilt from events, per token, day and status.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
a AS (SELECT DISTINCT tx_hash, log_index, contract_address, from_address, to_address, value, block_time FROM token_transfers),
b AS (
  SELECT DISTINCT tx_hash, log_index, contract_address, topic1[13:32] AS from_address,
         topic2[13:32] AS to_address, CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS value, block_time
  FROM event_logs
  WHERE topic0 = (SELECT v FROM reg WHERE name = 'transfer') AND topic1 IS NOT NULL AND topic2 IS NOT NULL AND topic3 IS NULL
    AND octet_length(data) = 32 AND data < unhex('000000000000000000000000000000004b3b4ca85a86c47a098a224000000000')
),
j AS (
  SELECT CASE WHEN a.tx_hash IS NOT NULL AND b.tx_hash IS NOT NULL
                   AND a.contract_address IS NOT DISTINCT FROM b.contract_address
                   AND a.from_address IS NOT DISTINCT FROM b.from_address
                   AND a.to_address IS NOT DISTINCT FROM b.to_address
                   AND a.value IS NOT DISTINCT FROM b.value
                   AND a.block_time IS NOT DISTINCT FROM b.block_time THEN 'matched'
              WHEN a.tx_hash IS NOT NULL AND b.tx_hash IS NOT NULL THEN 'differs'
              WHEN a.tx_hash IS NOT NULL THEN 'only_table' ELSE 'only_logs' END AS status,
         CASE WHEN a.tx_hash IS NOT NULL THEN a.contract_address ELSE b.contract_address END AS contract_address,
         CASE WHEN a.tx_hash IS NOT NULL THEN a.block_time ELSE b.block_time END AS t,
         CASE WHEN a.tx_hash IS NOT NULL THEN a.value ELSE b.value END AS value
  FROM a FULL JOIN b ON a.tx_hash = b.tx_hash AND a.log_index = b.log_index
)
SELECT contract_address, CAST(timezone('UTC', t) AS DATE) AS day, status, COUNT(*) AS transfers, CAST(SUM(value) AS DECIMAL(38,0)) AS value_sum
FROM j GROUP BY 1, 2, 3

-- The pool's payment events with loan id (topic1) and amount (data) decoded.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
ev AS (
  SELECT DISTINCT * FROM event_logs
  WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool') AND topic0 = (SELECT v FROM reg WHERE name = 'payment')
    AND block_number >= (SELECT start_block FROM reg WHERE name = 'pool')
)
SELECT tx_hash, log_index, block_number, timezone('UTC', block_time) AS block_time,
       CASE WHEN octet_length(topic1) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(topic1), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS loan_id, CASE WHEN octet_length(data) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(data), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS amount, false AS decode_error
FROM ev

-- The pool's 50 newest distinct events.
WITH reg AS (SELECT name, value_bytes AS v, start_block FROM protocol_registry)
SELECT timezone('UTC', block_time) AS block_time, block_number, tx_hash, topic0, data
FROM (SELECT DISTINCT * FROM event_logs WHERE contract_address = (SELECT v FROM reg WHERE name = 'pool'))
ORDER BY block_time DESC NULLS LAST, block_number DESC NULLS LAST, tx_hash DESC NULLS LAST,
         topic0 DESC NULLS LAST, data DESC NULLS LAST, log_index DESC NULLS LAST
LIMIT 50

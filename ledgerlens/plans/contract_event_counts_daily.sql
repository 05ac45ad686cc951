-- Events, transactions and payload bytes per emitter, signature and day.
SELECT contract_address, topic0, CAST(timezone('UTC', block_time) AS DATE) AS day, COUNT(*) AS event_count,
       COUNT(DISTINCT tx_hash) AS tx_count, CAST(SUM(octet_length(data)) AS BIGINT) AS data_bytes
FROM (SELECT DISTINCT tx_hash, log_index, contract_address, topic0, block_time, data FROM event_logs)
GROUP BY 1, 2, 3

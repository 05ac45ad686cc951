-- Each emitter's 50 newest distinct events.
SELECT contract_address, CAST(rank AS INTEGER) AS rank, timezone('UTC', block_time) AS block_time, block_number,
       tx_hash, log_index, topic0, data
FROM (
  SELECT *, row_number() OVER (PARTITION BY contract_address ORDER BY block_time DESC NULLS LAST,
         block_number DESC NULLS LAST, tx_hash DESC NULLS LAST, topic0 DESC NULLS LAST, data DESC NULLS LAST,
         log_index DESC NULLS LAST) AS rank
  FROM (SELECT DISTINCT * FROM event_logs)
) WHERE rank <= 50

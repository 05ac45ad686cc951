-- Rows, distinct events, copies and conflicting keys per table and day.

  SELECT 'event_logs' AS table_name, d AS day, SUM(n) AS row_count, COUNT(*) AS event_count,
         SUM(n) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE k > 1) AS conflicting_events
  FROM (SELECT CAST(timezone('UTC', block_time) AS DATE) AS d, tx_hash, log_index, COUNT(*) AS n,
               COUNT(DISTINCT (block_number, block_time, contract_address, topic0, topic1, topic2, topic3, data)) AS k
        FROM event_logs GROUP BY 1, 2, 3)
  GROUP BY 2 UNION ALL 
  SELECT 'token_transfers' AS table_name, d AS day, SUM(n) AS row_count, COUNT(*) AS event_count,
         SUM(n) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE k > 1) AS conflicting_events
  FROM (SELECT CAST(timezone('UTC', block_time) AS DATE) AS d, tx_hash, log_index, COUNT(*) AS n,
               COUNT(DISTINCT (block_number, block_time, contract_address, from_address, to_address, value)) AS k
        FROM token_transfers GROUP BY 1, 2, 3)
  GROUP BY 2 UNION ALL 
  SELECT 'nft_transfers' AS table_name, d AS day, SUM(n) AS row_count, COUNT(*) AS event_count,
         SUM(n) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE k > 1) AS conflicting_events
  FROM (SELECT CAST(timezone('UTC', block_time) AS DATE) AS d, tx_hash, log_index, COUNT(*) AS n,
               COUNT(DISTINCT (block_number, block_time, contract_address, from_address, to_address, token_id)) AS k
        FROM nft_transfers GROUP BY 1, 2, 3)
  GROUP BY 2

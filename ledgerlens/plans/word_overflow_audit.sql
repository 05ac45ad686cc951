-- Events whose data holds a 32-byte word of 10^38 or more, per emitter and signature.
WITH ev AS (SELECT DISTINCT tx_hash, log_index, contract_address, topic0, data FROM event_logs),
w AS (
  SELECT tx_hash, log_index, max(data[i * 32 + 1 : i * 32 + 32]) AS mx
  FROM (SELECT tx_hash, log_index, data, unnest(range(0, octet_length(data) // 32)) AS i FROM ev)
  WHERE data[i * 32 + 1 : i * 32 + 32] >= unhex('000000000000000000000000000000004b3b4ca85a86c47a098a224000000000')
  GROUP BY 1, 2
)
SELECT ev.contract_address, ev.topic0, COUNT(w.mx) AS overflow_events, COUNT(*) AS total_events,
       lower(hex(max(w.mx))) AS max_word_hex
FROM ev LEFT JOIN w ON ev.tx_hash = w.tx_hash AND ev.log_index = w.log_index
GROUP BY 1, 2
HAVING COUNT(w.mx) > 0

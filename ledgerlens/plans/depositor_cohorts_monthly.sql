-- Depositor retention by month of first deposit.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
tt AS (SELECT DISTINCT * FROM token_transfers),
calls AS (SELECT tx_hash, block_time, from_address AS caller FROM chain_txs
          WHERE to_address = (SELECT v FROM reg WHERE name = 'pool') AND data[1:4] = (SELECT v FROM reg WHERE name = 'deposit')),
q AS (
  SELECT c.tx_hash, c.block_time, c.caller, SUM(p.value) AS v
  FROM calls c JOIN tt p ON p.tx_hash = c.tx_hash AND p.contract_address = (SELECT v FROM reg WHERE name = 'stable')
       AND p.from_address = c.caller AND p.to_address = (SELECT v FROM reg WHERE name = 'pool')
  WHERE EXISTS (SELECT 1 FROM tt m WHERE m.tx_hash = c.tx_hash AND m.contract_address = (SELECT v FROM reg WHERE name = 'pool')
                AND m.from_address = unhex(repeat('00', 20)) AND m.to_address = c.caller)
  GROUP BY 1, 2, 3
),
act AS (SELECT DISTINCT caller, CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS m FROM q),
first AS (SELECT caller, MIN(m) AS cm FROM act GROUP BY 1),
sizes AS (SELECT cm, COUNT(*) AS n FROM first GROUP BY 1)
SELECT f.cm AS cohort_month, a.m AS active_month,
       CAST(datediff('month', f.cm, a.m) AS INTEGER) AS months_since, s.n AS cohort_size,
       COUNT(*) AS active_depositors, COUNT(*) / s.n AS retention
FROM act a JOIN first f ON a.caller = f.caller JOIN sizes s ON s.cm = f.cm
GROUP BY f.cm, a.m, s.n

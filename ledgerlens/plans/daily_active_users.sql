-- Distinct successful callers of the pool or queue per day, and first-timers.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
c AS (SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, from_address FROM chain_txs
      WHERE success AND to_address IN ((SELECT v FROM reg WHERE name = 'pool'), (SELECT v FROM reg WHERE name = 'redeemer'))),
first AS (SELECT from_address, MIN(day) AS day FROM c GROUP BY 1)
SELECT c.day, COUNT(DISTINCT c.from_address) AS active_users,
       (SELECT COUNT(*) FROM first f WHERE f.day = c.day) AS new_users, COUNT(*) AS calls
FROM c GROUP BY c.day

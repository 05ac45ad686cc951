-- Redemption queue inflow, withdrawals, running backlog and days to clear it.
WITH reg AS (SELECT name, value_bytes AS v, start_block FROM protocol_registry),
ev AS (
  SELECT DISTINCT * FROM event_logs
  WHERE contract_address = (SELECT v FROM reg WHERE name = 'redeemer')
    AND topic0 IN ((SELECT v FROM reg WHERE name = 'inflow'), (SELECT v FROM reg WHERE name = 'withdrawal'))
    AND block_number >= (SELECT start_block FROM reg WHERE name = 'redeemer')
),
a AS (
  SELECT date_trunc('day', timezone('UTC', block_time)) AS d, topic0 = (SELECT v FROM reg WHERE name = 'inflow') AS is_in, CASE WHEN octet_length(topic2) BETWEEN 1 AND 32 THEN CAST(('0x' || substr(lpad(hex(topic2), 64, '0'), 33, 32))::UHUGEINT AS DECIMAL(38,0)) END AS amt FROM ev
),
daily AS (
  SELECT d, COALESCE(SUM(amt) FILTER (WHERE is_in), 0) AS vin,
            COALESCE(SUM(amt) FILTER (WHERE NOT is_in), 0) AS vout
  FROM a GROUP BY d
),
s AS (SELECT d, vin, vout, SUM(vin - vout) OVER (ORDER BY d) AS backlog FROM daily)
SELECT d AS day,
       CAST(vin AS DOUBLE) / 1e6 AS volume_deposited,
       CAST(vout AS DOUBLE) / 1e6 AS volume_redeemed,
       CAST(backlog AS DOUBLE) / 1e6 AS amount_waiting_for_redemption,
       CASE WHEN vout > 0 THEN CAST(backlog AS DOUBLE) / CAST(vout AS DOUBLE) END AS est_wait_days
FROM s
ORDER BY 1 DESC

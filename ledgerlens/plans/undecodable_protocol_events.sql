-- Protocol-signature events whose amount cannot be decoded, with the reason.
WITH reg AS (SELECT name, kind, value_bytes AS v, start_block FROM protocol_registry),
ev AS (SELECT DISTINCT * FROM event_logs WHERE topic0 IN ((SELECT v FROM reg WHERE name = 'payment'), (SELECT v FROM reg WHERE name = 'inflow'), (SELECT v FROM reg WHERE name = 'withdrawal'))),
k AS (
  SELECT *, CASE WHEN topic0 = (SELECT v FROM reg WHERE name = 'payment') THEN 'payment' WHEN topic0 = (SELECT v FROM reg WHERE name = 'inflow') THEN 'inflow' ELSE 'withdrawal' END AS signature
  FROM ev
),
x AS (
  SELECT *, CASE
    WHEN signature = 'payment' AND octet_length(data) <> 32 THEN 'bad_length'
    WHEN signature = 'payment' AND data >= unhex('000000000000000000000000000000004b3b4ca85a86c47a098a224000000000') THEN 'overflow'
    WHEN signature <> 'payment' AND topic2 IS NULL THEN 'missing_amount'
    WHEN signature <> 'payment' AND (octet_length(topic2) > 32 OR lpad(hex(topic2), 64, '0') >= hex(unhex('000000000000000000000000000000004b3b4ca85a86c47a098a224000000000'))) THEN 'overflow'
  END AS reason FROM k
)
SELECT tx_hash, log_index, contract_address, signature, CAST(octet_length(data) AS INTEGER) AS data_length, reason
FROM x WHERE reason IS NOT NULL

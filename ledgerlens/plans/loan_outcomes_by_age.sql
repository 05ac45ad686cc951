-- Loans by age in days: how many were still watched, how many ended then and how,
-- and the shares that follow.
WITH RECURSIVE reg AS (SELECT name, value_bytes AS v FROM protocol_registry),
ids AS (SELECT token_id AS id, MIN(block_time) AS opened FROM nft_transfers
        WHERE contract_address IN (SELECT v FROM reg WHERE name IN ('loan_nft_a', 'loan_nft_b')) AND from_address = unhex(repeat('00', 20)) GROUP BY 1),
calls AS (SELECT TRY_CAST(TRY_CAST('0x' || substr(lpad(hex(data[5:36]), 64, '0'), 33, 32) AS UHUGEINT) AS DECIMAL(38,0)) AS id, block_time AS t,
                 data[1:4] = (SELECT v FROM reg WHERE name = 'default') AS defaulted
          FROM chain_txs WHERE success AND to_address = (SELECT v FROM reg WHERE name = 'pool') AND octet_length(data) >= 36
            AND data[1:4] IN (SELECT v FROM reg WHERE name IN ('early_repay', 'default'))),
ended AS (SELECT ids.id, MIN(t) AS t, arg_min(defaulted, (t, defaulted)) AS defaulted FROM ids JOIN calls ON calls.id = ids.id AND t >= opened GROUP BY 1),
loans AS (SELECT CAST(epoch_us(COALESCE(t, (SELECT MAX(block_time) FROM chain_txs)) - opened) // 86400000000 AS INTEGER) AS age, defaulted FROM ids LEFT JOIN ended USING (id)),
days AS (SELECT CAST(UNNEST(range(0, (SELECT MAX(age) + 1 FROM loans))) AS INTEGER) AS age_days),
counts AS (SELECT age_days, COUNT(*) FILTER (age >= age_days) AS at_risk, COUNT(*) FILTER (age = age_days AND defaulted) AS defaulted,
                  COUNT(*) FILTER (age = age_days AND NOT defaulted) AS repaid_early FROM days, loans GROUP BY 1),
steps AS (SELECT -1 AS age_days, 0::BIGINT AS at_risk, 0::BIGINT AS defaulted, 0::BIGINT AS repaid_early, 1.0::DOUBLE AS neither_share, 0.0::DOUBLE AS defaulted_share, 0.0::DOUBLE AS repaid_early_share
          UNION ALL
          SELECT c.age_days, c.at_risk, c.defaulted, c.repaid_early, s.neither_share * (1 - (c.defaulted + c.repaid_early) / c.at_risk),
                 s.defaulted_share + s.neither_share * c.defaulted / c.at_risk, s.repaid_early_share + s.neither_share * c.repaid_early / c.at_risk
          FROM steps s JOIN counts c ON c.age_days = s.age_days + 1)
SELECT * FROM steps WHERE age_days >= 0

-- Successful, slot 305000000..308000000, block time from 2026-03-20.
WITH r AS (SELECT signature, slot,
       CASE WHEN blockTime IS NULL OR blockTime = 0 THEN NULL ELSE make_timestamp(blockTime * 1000000) END AS block_time,
       (meta IS NOT NULL AND meta.err IS NULL) AS success,
       meta.err AS err
FROM (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY signature ORDER BY slot) = 1))
SELECT * FROM r
WHERE success AND slot BETWEEN 305000000 AND 308000000 AND block_time >= TIMESTAMP '2026-03-20 00:00:00'

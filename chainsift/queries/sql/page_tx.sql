-- Newest slot first, offset 20, limit 50.
WITH r AS (SELECT signature, slot,
       CASE WHEN blockTime IS NULL OR blockTime = 0 THEN NULL ELSE make_timestamp(blockTime * 1000000) END AS block_time,
       (meta IS NOT NULL AND meta.err IS NULL) AS success,
       meta.err AS err
FROM (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY signature ORDER BY slot) = 1)),
p AS (SELECT * FROM r ORDER BY slot DESC, signature DESC LIMIT 50 OFFSET 20)
SELECT CAST(row_number() OVER (ORDER BY slot DESC, signature DESC) AS INTEGER) AS rank,
       signature, slot, block_time, success, err
FROM p

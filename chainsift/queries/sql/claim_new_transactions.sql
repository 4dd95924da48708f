-- Records of signatures not committed (committed: landed below slot 305000000).
WITH r AS (SELECT signature, slot,
       CASE WHEN blockTime IS NULL OR blockTime = 0 THEN NULL ELSE make_timestamp(blockTime * 1000000) END AS block_time,
       (meta IS NOT NULL AND meta.err IS NULL) AS success,
       meta.err AS err
FROM (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY signature ORDER BY slot) = 1)),
c AS (SELECT DISTINCT signature FROM raw_transactions WHERE slot < 305000000)
SELECT * FROM r WHERE signature NOT IN (SELECT signature FROM c)

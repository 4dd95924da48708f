-- Records per ISO week (Monday 00:00 UTC); unknown times form one bucket.
WITH r AS (SELECT signature, slot,
       CASE WHEN blockTime IS NULL OR blockTime = 0 THEN NULL ELSE make_timestamp(blockTime * 1000000) END AS block_time,
       (meta IS NOT NULL AND meta.err IS NULL) AS success,
       meta.err AS err
FROM (SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY signature ORDER BY slot) = 1))
SELECT CAST(date_trunc('week', block_time) AS TIMESTAMP) AS period, count(*) AS count
FROM r GROUP BY 1

-- Chronological listing in chunks of 100.
WITH l AS (SELECT signature, min(ord) AS ord, arg_min(slot, ord) AS slot FROM raw_signatures GROUP BY signature),
s AS (SELECT signature, row_number() OVER (ORDER BY ord DESC, signature) AS seq FROM l)
SELECT signature, seq, CAST(floor((seq - 1) / 100) AS BIGINT) AS chunk_id FROM s

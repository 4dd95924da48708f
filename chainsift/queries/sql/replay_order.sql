-- The listing oldest first.
WITH l AS (SELECT signature, min(ord) AS ord, arg_min(slot, ord) AS slot FROM raw_signatures GROUP BY signature)
SELECT signature, slot, ord, row_number() OVER (ORDER BY ord DESC, signature) AS seq FROM l

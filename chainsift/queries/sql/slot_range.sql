-- Listed signatures with 306000000 <= slot <= 306500000.
WITH l AS (SELECT signature, min(ord) AS ord, arg_min(slot, ord) AS slot FROM raw_signatures GROUP BY signature)
SELECT signature, slot, ord FROM l WHERE slot BETWEEN 306000000 AND 306500000

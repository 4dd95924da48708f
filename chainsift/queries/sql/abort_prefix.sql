-- Entries before the oldest listed signature without a landed transaction.
WITH l AS (SELECT signature, min(ord) AS ord, arg_min(slot, ord) AS slot FROM raw_signatures GROUP BY signature),
m AS (SELECT max(ord) AS cut FROM l WHERE signature NOT IN (SELECT signature FROM raw_transactions)),
k AS (SELECT l.* FROM l, m WHERE m.cut IS NULL OR l.ord > m.cut)
SELECT signature, slot, ord, row_number() OVER (ORDER BY ord DESC, signature) AS seq FROM k

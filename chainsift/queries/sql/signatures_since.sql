-- Entries newer than the median entry of the listing, oldest first.
WITH l AS (SELECT signature, min(ord) AS ord, arg_min(slot, ord) AS slot FROM raw_signatures GROUP BY signature),
r AS (SELECT *, row_number() OVER (ORDER BY ord, signature) AS rn, count(*) OVER () AS n FROM l),
a AS (SELECT ord AS until_ord FROM r WHERE rn = floor((n + 1) / 2)),
k AS (SELECT l.* FROM l, a WHERE l.ord < a.until_ord)
SELECT signature, slot, ord, row_number() OVER (ORDER BY ord DESC, signature) AS seq FROM k

-- Entries after the first occurrence of each list's middle entry.
WITH e AS (SELECT * FROM (SELECT list_id, pos, regexp_replace(any_value(signature), '^\s+|\s+$', '', 'g') AS signature
    FROM signature_lists GROUP BY list_id, pos) WHERE signature <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pos) - 1 AS i,
             count(*) OVER (PARTITION BY list_id) AS n FROM e),
c AS (SELECT list_id, signature AS ckpt FROM r WHERE i = floor(n / 2)),
f AS (SELECT e.list_id, min(e.pos) AS after_pos FROM e JOIN c ON e.list_id = c.list_id AND e.signature = c.ckpt
      GROUP BY e.list_id)
SELECT e.list_id, e.pos, e.signature FROM e LEFT JOIN f USING (list_id)
WHERE f.after_pos IS NULL OR e.pos > f.after_pos

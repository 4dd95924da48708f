-- List entries present in the listing, with the listing's slot.
WITH l AS (SELECT signature, min(ord) AS ord, arg_min(slot, ord) AS slot FROM raw_signatures GROUP BY signature),
e AS (SELECT list_id, pos, regexp_replace(any_value(signature), '^\s+|\s+$', '', 'g') AS signature
    FROM signature_lists GROUP BY list_id, pos)
SELECT e.list_id, e.pos, e.signature, l.slot FROM e JOIN l USING (signature) WHERE e.signature <> ''

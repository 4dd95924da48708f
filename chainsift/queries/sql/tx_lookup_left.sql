-- Every list entry with its landed transaction, if any.
WITH e AS (SELECT * FROM (SELECT list_id, pos, regexp_replace(any_value(signature), '^\s+|\s+$', '', 'g') AS signature
    FROM signature_lists GROUP BY list_id, pos) WHERE signature <> ''),
t AS (SELECT signature, any_value(slot) AS slot, any_value(blockTime) AS bt FROM raw_transactions GROUP BY signature)
SELECT e.list_id, e.pos, e.signature, t.signature IS NOT NULL AS found, t.slot,
       CASE WHEN t.bt IS NULL OR t.bt = 0 THEN NULL ELSE make_timestamp(t.bt * 1000000) END AS block_time
FROM e LEFT JOIN t USING (signature)

-- Distinct keys per transaction, first-seen position, indexed programs removed.
WITH p AS (
  SELECT list(DISTINCT program_id) AS ids FROM program_definitions
  WHERE program_id IS NOT NULL
    AND (regexp_matches(idl_json, '"name":\s*"tidepool"') OR regexp_matches(idl_json, '"name":\s*"quill_registry"'))),
t AS (SELECT signature, any_value(transaction) AS tx FROM raw_transactions GROUP BY signature),
k AS (SELECT signature, unnest(tx.message.accountKeys) AS x, unnest(range(len(tx.message.accountKeys))) AS position
      FROM t),
r AS (SELECT signature, CASE WHEN x LIKE '{%' THEN json_extract_string(x, '$.pubkey') ELSE x END AS pubkey, position
      FROM k)
SELECT signature, pubkey, CAST(min(position) AS INTEGER) AS first_position
FROM r, p WHERE pubkey IS NULL OR NOT list_contains(p.ids, pubkey)
GROUP BY signature, pubkey

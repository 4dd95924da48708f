-- Top-level and inner instructions of the indexed programs, numbered as the
-- indexer numbers them (inner: top-level count + group * 1000 + position).
WITH p AS (
  SELECT list(DISTINCT program_id) AS ids FROM program_definitions
  WHERE program_id IS NOT NULL
    AND (regexp_matches(idl_json, '"name":\s*"tidepool"') OR regexp_matches(idl_json, '"name":\s*"quill_registry"'))),
t AS (
  SELECT signature, any_value(transaction) AS tx, any_value(meta) AS m FROM raw_transactions GROUP BY signature),
k AS (
  SELECT signature, tx, m,
         list_transform(tx.message.accountKeys,
                        lambda x: CASE WHEN x LIKE '{%' THEN json_extract_string(x, '$.pubkey') ELSE x END) AS keys,
         coalesce(len(tx.message.instructions), 0) AS n_top
  FROM t),
top AS (
  SELECT signature, keys, unnest(tx.message.instructions) AS ix,
         unnest(range(len(tx.message.instructions))) AS i
  FROM k),
grp AS (
  SELECT signature, keys, n_top, unnest(m.innerInstructions) AS g FROM k WHERE m IS NOT NULL),
inner_rows AS (
  SELECT signature, keys, n_top, g."index" AS grp_index, unnest(g.instructions) AS ix,
         unnest(range(len(g.instructions))) AS j
  FROM grp),
rows AS (
  SELECT signature, keys, ix, CAST(i AS INTEGER) AS instruction_index, false AS is_inner,
         CAST(NULL AS INTEGER) AS inner_group, CAST(NULL AS INTEGER) AS inner_position FROM top
  UNION ALL
  SELECT signature, keys, ix, CAST(n_top + grp_index * 1000 + j AS INTEGER), true,
         CAST(grp_index AS INTEGER), CAST(j AS INTEGER) FROM inner_rows)
SELECT signature, instruction_index,
       coalesce(ix.programId, CASE WHEN ix.programIdIndex >= 0 THEN keys[ix.programIdIndex + 1] END) AS program_id,
       is_inner, inner_group, inner_position,
       list_transform(ix.accounts,
                      lambda a: CASE WHEN regexp_full_match(a, '[0-9]{1,3}') THEN keys[CAST(a AS INTEGER) + 1] ELSE a END)
         AS accounts,
       ix.data AS data
FROM rows, p
WHERE list_contains(p.ids, coalesce(ix.programId, CASE WHEN ix.programIdIndex >= 0 THEN keys[ix.programIdIndex + 1] END))

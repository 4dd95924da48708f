WITH landed AS (
  SELECT DISTINCT ON (signature) signature, meta.err IS NOT NULL AS is_failed,
    list_transform(transaction.message.accountKeys,
      lambda k: CASE WHEN k LIKE '{%' THEN json_extract_string(k, '$.pubkey') ELSE k END) AS keys,
    list_concat(coalesce(transaction.message.instructions, []),
      coalesce(flatten(list_transform(meta.innerInstructions, lambda g: g.instructions)), [])) AS calls
  FROM raw_transactions
), programs AS (
  SELECT DISTINCT signature, is_failed, program
  FROM (SELECT signature, is_failed, coalesce(c.programId, CASE WHEN c.programIdIndex >= 0 THEN keys[c.programIdIndex + 1] END) AS program
        FROM landed, unnest(calls) AS u(c))
  WHERE program IS NOT NULL
)
SELECT a.program AS program_a, b.program AS program_b, count(*) AS transactions, count(*) FILTER (a.is_failed) AS failed
FROM programs a JOIN programs b ON a.signature = b.signature AND a.program < b.program
GROUP BY ALL

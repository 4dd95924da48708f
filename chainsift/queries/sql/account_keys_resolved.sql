-- Account key lists resolved to plain keys.
WITH t AS (SELECT signature, any_value(transaction) AS tx FROM raw_transactions GROUP BY signature),
k AS (SELECT signature, unnest(tx.message.accountKeys) AS k,
             unnest(range(len(tx.message.accountKeys))) AS position FROM t)
SELECT signature, CAST(position AS INTEGER) AS position,
       CASE WHEN k LIKE '{%' THEN json_extract_string(k, '$.pubkey') ELSE k END AS pubkey,
       position = 0 AS is_fee_payer
FROM k
